"""Streaming ingestion of delivered CSV lines, with a per-file audit ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.analytics.insights import aggregate_funding
from fundlens.cleaning.recipe import clean
from fundlens.functions import money
from fundlens.operators.joins import null_safe_join
from fundlens.schema import DEAL_FIELDS
from fundlens.session import cached, run_concurrently
from fundlens.sources import deliveries
from fundlens.sources.store import Store, Version
from fundlens.streaming.job import StreamingJob
from fundlens.streaming.tables import TotalsTable, append_batch, matching

_TOTALS_SCHEMA = (
    "file_id bigint, accepted_lines bigint, rejected_lines bigint, deals bigint, "
    + ", ".join(f"{name} double" for name in money.PARTIAL_SUM_COLUMNS)
)


class CsvIngestJob(StreamingJob):
    """Appends cleaned rows from files with a valid header to ``deals``, deduplicated per file.

    Malformed lines are written to ``rejected_lines`` and per-file running totals to
    ``file_totals``. A file's lines may span any number of batches. ``read_files`` is called for
    each batch to pick up new headers.
    """

    DEALS, REJECTED = "deals", "rejected_lines"
    TOTALS = TotalsTable("file_totals", ["file_id"])

    def __init__(
        self, spark: SparkSession, output: str, read_files: Callable[[], DataFrame]
    ):
        super().__init__(spark, output)
        self._read_files = read_files

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        with cached(deliveries.parse_lines(self._read_files(), batch_df)) as parsed_df:
            raw_df = deliveries.accepted_rows(parsed_df.filter("schema_ok"))
            deals_df = self._not_yet_stored(
                version, clean(raw_df.select("file_id", *DEAL_FIELDS)), batch_df
            )
            loaded_df, _ = run_concurrently(
                self.spark,
                lambda: append_batch(version, self.DEALS, deals_df),
                lambda: append_batch(
                    version, self.REJECTED, deliveries.rejected_lines(parsed_df)
                ),
            )
            counts_df = deliveries.count_lines(parsed_df)
            funding_df = aggregate_funding(loaded_df, "file_id")
            self.TOTALS.add(
                version, counts_df.unionByName(funding_df, allowMissingColumns=True)
            )

    def result(self) -> DataFrame:
        """Build the ledger, one row per delivered file, and write it to ``<output>/ledger``."""
        totals_df = self.TOTALS.read(self.store.current(), _TOTALS_SCHEMA)
        files_df = deliveries.check_headers(self._read_files()).join(
            totals_df, "file_id", "left"
        )
        ledger_df = files_df.fillna(0).select(
            "file_id",
            F.when(F.col("schema_ok"), "loaded").otherwise("refused").alias("status"),
            F.col("accepted_lines").alias("rows_read"),
            "rejected_lines",
            F.col("deals").alias("rows_loaded"),
            money.total().alias("total_funding"),
        )
        return Store(self.spark, f"{self.output}/ledger").replace("files", ledger_df)

    def _not_yet_stored(
        self, version: Version, deals_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        """Drop deals loaded by earlier batches, reading stored rows only for this batch's files."""
        if self.DEALS not in version.tables:
            return deals_df
        filter_batch_files = matching(lines_df.select("file_id").dropna().distinct())
        filter_seen_files = matching(
            filter_batch_files(version.read(self.TOTALS.name))
            .select("file_id")
            .distinct()
        )
        return null_safe_join(
            deals_df,
            filter_seen_files(version.read(self.DEALS)),
            deals_df.columns,
            "anti",
        )
