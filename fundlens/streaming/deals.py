"""Streaming jobs that maintain deal tables from the provider feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.analytics.insights import sector_summary
from fundlens.cleaning.recipe import amount_rejection_reason, normalise
from fundlens.functions import money
from fundlens.functions.columns import present
from fundlens.operators.ordering import last_per_group
from fundlens.schema import CLEAN_COLUMNS, DEAL_FIELDS
from fundlens.session import cached, run_concurrently
from fundlens.sources.store import Version
from fundlens.streaming.arrivals import deduplicate_stream
from fundlens.streaming.job import StreamingJob
from fundlens.streaming.tables import KeyedTable, append_batch, matching
from fundlens.warehouse.feed import (
    MESSAGE_ORDER,
    NEW,
    changes,
    unusable_messages,
    get_latest_changes,
)

QUARANTINE = "quarantine"


class CleanDealsJob(StreamingJob):
    """Appends new deals to ``deals``, dropping duplicates no matter how late they arrive.

    New-deal messages without a positive amount are written to ``quarantine``.
    """

    DEALS = "deals"

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return rows with either a clean ``deal`` or a rejected ``message`` and its ``reason``."""
        new_df = stream_df.filter(F.col("change_type") == NEW)
        normalised_df = normalise(
            new_df.select(*DEAL_FIELDS, F.struct(*stream_df.columns).alias("message"))
        )
        reason = amount_rejection_reason(F.col("funding_amount"))
        validated_df = normalised_df.select(
            F.when(reason.isNull(), F.struct(*CLEAN_COLUMNS)).alias("deal"),
            F.when(reason.isNotNull(), F.col("message")).alias("message"),
            reason.alias("reason"),
        )
        return deduplicate_stream(validated_df)

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        with cached(batch_df):
            append_batch(
                version, self.DEALS, batch_df.filter(present("deal")).select("deal.*")
            )
            rejected_df = batch_df.filter(present("reason")).select(
                "message.*", "reason"
            )
            append_batch(version, QUARANTINE, rejected_df)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated raw messages in quarantine, with their rejection ``reason``."""
        return self.store.read(QUARANTINE)

    def result(self) -> DataFrame:
        return self.store.read(self.DEALS)


class UpsertDealsJob(StreamingJob):
    """Upserts the latest state of each deal and writes invalid messages to ``quarantine``.

    The table resolves each deal's current row by send order, so the query is stateless.
    Withdrawn deals are kept as tombstones, so a late-arriving older message cannot restore them.
    """

    DEALS = KeyedTable("deals", ["deal_id"], MESSAGE_ORDER)
    UNUSABLE = KeyedTable(QUARANTINE, ["message_id"])

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.DEALS.upsert(version, get_latest_changes(changes(batch_df))),
            lambda: self.UNUSABLE.upsert(version, unusable_messages(batch_df)),
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated raw messages in quarantine, with their rejection ``reason``."""
        return self.UNUSABLE.read(self.store.current())

    def result(self) -> DataFrame:
        return self.DEALS.read(self.store.current())


class SectorFundingJob(StreamingJob):
    """Incrementally maintains ``sector_funding``, starting from a snapshot of stored deals.

    The snapshot is read only on the first start. It is aggregated, and its sectors and amounts are
    persisted sorted by id, so a later load cannot make the totals inconsistent. Each batch then
    retracts its deals' previous contributions and adds their new ones. Small batches filter by
    deal id, which lets the scan skip files with no matching deals.
    """

    OPENING = "opening_deals"
    CHANGED = KeyedTable("changed_deals", ["deal_id"], MESSAGE_ORDER)
    REPLACED = "deals_before_last_batch"
    TOTALS = "running_totals"
    SUMMARY = "sector_funding"

    def __init__(self, spark: SparkSession, output: str, snapshot: DataFrame):
        super().__init__(spark, output)
        self._snapshot = snapshot.select(
            F.col("id").alias("deal_id"), "sector", "funding_amount"
        )

    def open(self, version: Version) -> None:
        initial_df = version.replace(self.OPENING, self._snapshot.orderBy("deal_id"))
        self._sum_up(version, _funding_deltas(initial_df, +1))

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Select the sector and amount of each valid message. Withdrawals have a null amount."""
        return changes(stream_df).select(*self._snapshot.columns, *MESSAGE_ORDER)

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        committed_version = self.store.current()
        latest_df = self.CHANGED.upsert(version, get_latest_changes(batch_df))
        filter_changed_deals = matching(latest_df.select("deal_id"))
        initial_df = filter_changed_deals(committed_version.read(self.OPENING))
        # Snapshot rows have a null send time, so they sort before every message.
        history_df = initial_df.unionByName(
            latest_df.limit(0), allowMissingColumns=True
        )
        if self.CHANGED.name in committed_version.tables:
            history_df = history_df.unionByName(
                self.CHANGED.read(committed_version, filter_changed_deals)
            )
        before_df = version.replace(
            self.REPLACED, last_per_group(history_df, ["deal_id"], MESSAGE_ORDER)
        )
        after_df = last_per_group(
            before_df.unionByName(latest_df), ["deal_id"], MESSAGE_ORDER
        )
        deltas_df = _funding_deltas(after_df, +1).unionByName(
            _funding_deltas(before_df, -1)
        )
        self._sum_up(
            version, committed_version.read(self.TOTALS).unionByName(deltas_df)
        )

    def result(self) -> DataFrame:
        return self.store.read(self.SUMMARY)

    def _sum_up(self, version: Version, deltas_df: DataFrame) -> None:
        aggs = (F.sum("deals").alias("deals"), *money.merge_partial_sums())
        buckets_df = (
            deltas_df.groupBy("sector", "magnitude")
            .agg(*aggs)
            .filter(F.col("deals") > 0)
        )
        totals_df = version.replace(self.TOTALS, buckets_df)
        version.replace(
            self.SUMMARY, sector_summary(totals_df.groupBy("sector").agg(*aggs))
        )


def _funding_deltas(deals_df: DataFrame, sign: int) -> DataFrame:
    """Return each deal's delta to the running totals: ``sign`` is +1 to add or -1 to retract.

    Totals are bucketed by order of magnitude, so adding and later retracting an extreme outlier
    does not cause floating-point precision loss in the sums of typical amounts.
    """
    amount = F.col("funding_amount")
    parts = zip(money.PARTIAL_SUM_COLUMNS, money.split(amount), strict=True)
    return deals_df.filter(amount.isNotNull()).select(
        "sector",
        F.floor(F.log10(amount)).alias("magnitude"),
        F.lit(sign).cast("long").alias("deals"),
        *((part * sign).alias(name) for name, part in parts),
    )
