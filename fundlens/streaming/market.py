"""Streaming market analytics: most active investors and outlier funding amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.analytics.insights import aggregate_funding
from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.functions import money
from fundlens.functions.columns import present
from fundlens.operators.medians import exact_medians
from fundlens.operators.ordering import top_per_group
from fundlens.sources.store import Version
from fundlens.streaming.arrivals import deduplicate_stream
from fundlens.streaming.job import StreamingJob
from fundlens.streaming.tables import TotalsTable, append_batch
from fundlens.warehouse.feed import AMEND, NEW, normalise_messages


class TopInvestorsJob(StreamingJob):
    """Ranks investors by new deal count over a sliding window, one week long by default.

    A window starts at every UTC midnight. Totals are stored for all investors because a late
    message can move any of them into the top N.
    """

    TOTALS = TotalsTable("window_totals", ["window_start", "investor"])

    def __init__(
        self, spark: SparkSession, output: str, days: int = 7, top_n: int = 10
    ):
        super().__init__(spark, output)
        self._days = days
        self._leaders = top_n

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated new-deal messages with an investor, send time and positive amount."""
        new_df = normalise_messages(stream_df.filter(F.col("change_type") == NEW))
        valid_df = keep_positive_amounts(new_df).filter(present("sent_at", "investor"))
        return deduplicate_stream(
            valid_df.select("message_id", "sent_at", "investor", "funding_amount")
        )

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        totals_df = aggregate_funding(
            batch_df, F.window("sent_at", f"{self._days} days", "1 day"), "investor"
        )
        keyed_df = totals_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        self.TOTALS.add(version, keyed_df)

    def result(self) -> DataFrame:
        totals_df = self.TOTALS.read(self.store.current())
        top_df = top_per_group(
            totals_df, ["window_start"], [F.desc("deals"), "investor"], self._leaders
        )
        total_deployed = money.total().alias("total_deployed")
        return top_df.select(
            "window_start", "rank", "investor", "deals", total_deployed
        )


class AmountAlertsJob(StreamingJob):
    """Appends messages whose amount is an outlier for their funding round to ``alerts``.

    An outlier is above ``median * factor`` or below ``median / factor``, using the round's exact
    median in the snapshot. Medians are persisted on the first start, so a restarted job uses the
    same baseline.
    """

    TYPICAL, ALERTS = "typical_amounts", "alerts"

    def __init__(
        self, spark: SparkSession, output: str, snapshot: DataFrame, factor: float = 10
    ):
        super().__init__(spark, output)
        self._snapshot = snapshot
        self._factor = factor

    def open(self, version: Version) -> None:
        amount = F.col("funding_amount")
        medians_df = exact_medians(self._snapshot, ["round"], amount, "typical_amount")
        version.replace(self.TYPICAL, medians_df)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated alerts for outlier amounts."""
        amount = F.col("funding_amount")
        median = F.col("typical_amount")
        too_high = amount > median * self._factor
        too_low = amount < median / self._factor
        messages_df = normalise_messages(
            stream_df.filter(F.col("change_type").isin(NEW, AMEND))
        )
        return deduplicate_stream(
            keep_positive_amounts(messages_df)
            .join(self.store.read(self.TYPICAL), "round")
            .filter(too_high | too_low)
            .select("message_id", "deal_id", "company_name", "round", amount, median)
            .withColumn("side", F.when(too_high, "high").otherwise("low"))
        )

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        append_batch(version, self.ALERTS, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)
