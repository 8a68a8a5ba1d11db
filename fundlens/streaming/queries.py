"""Entry points that backfill streaming jobs from a data directory's logs, restarting halfway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.schema import DELIVERED_LINE_SCHEMA, FEED_SCHEMA
from fundlens.sources.scratch import output_folder
from fundlens.sources.tables import read_table
from fundlens.streaming.deals import CleanDealsJob, UpsertDealsJob, SectorFundingJob
from fundlens.streaming.ingest import CsvIngestJob
from fundlens.streaming.job import StreamingJob, backfill
from fundlens.streaming.market import AmountAlertsJob, TopInvestorsJob
from fundlens.streaming.providers import (
    DeliverySessionsJob,
    HourlyQualityJob,
    TimelinessJob,
)


def _backfill_from_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    feed_df = read_table(job.spark, data_dir, "deal_feed")
    return backfill(job, feed_df, FEED_SCHEMA, arrival=F.unix_micros("received_at"))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered file exactly once and return the per-file audit ledger."""
    output_dir = output_folder(spark, output, "csv-ingest")
    job = CsvIngestJob(
        spark, output_dir, lambda: read_table(spark, data_dir, "deal_files")
    )
    lines_df = read_table(spark, data_dir, "deal_lines")
    return backfill(job, lines_df, DELIVERED_LINE_SCHEMA, arrival=F.col("line_no"))


def stream_clean_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean newly reported deals and write them to a deduplicated table."""
    return _backfill_from_feed(
        CleanDealsJob(spark, output_folder(spark, output, "clean-deals")), data_dir
    )


def stream_upsert_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each reported deal, handling out-of-order changes."""
    return _backfill_from_feed(
        UpsertDealsJob(spark, output_folder(spark, output, "latest-deals")), data_dir
    )


def stream_sector_funding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain funding totals per sector as deals are added, amended and withdrawn."""
    snapshot_df = read_table(spark, data_dir, "companies")
    job = SectorFundingJob(
        spark, output_folder(spark, output, "sector-funding"), snapshot_df
    )
    return _backfill_from_feed(job, data_dir)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly data quality scores for each provider."""
    job = HourlyQualityJob(spark, output_folder(spark, output, "hourly-quality"))
    return _backfill_from_feed(job, data_dir)


def stream_top_investors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten investors by new deal count in each seven-day sliding window."""
    job = TopInvestorsJob(spark, output_folder(spark, output, "top-investors"))
    return _backfill_from_feed(job, data_dir)


def stream_late_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record messages that are not on time and count messages by provider and timing category."""
    return _backfill_from_feed(
        TimelinessJob(spark, output_folder(spark, output, "timeliness")), data_dir
    )


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each provider's messages into sessions that end after 30 minutes of inactivity."""
    job = DeliverySessionsJob(spark, output_folder(spark, output, "delivery-sessions"))
    return _backfill_from_feed(job, data_dir)


def stream_amount_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag messages whose amount is above 10x or below 0.1x the median for their funding round."""
    snapshot_df = read_table(spark, data_dir, "companies")
    job = AmountAlertsJob(
        spark, output_folder(spark, output, "amount-alerts"), snapshot_df
    )
    return _backfill_from_feed(job, data_dir)
