"""Streaming jobs that monitor each provider's data quality and timeliness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import present, sum_if
from fundlens.quality import checks
from fundlens.schema import CLEAN_COLUMNS
from fundlens.session import cached
from fundlens.sources.store import Version
from fundlens.streaming.arrivals import (
    deduplicate_stream,
    is_first_arrival,
    with_batch_clock,
)
from fundlens.streaming.job import StreamingJob
from fundlens.streaming.tables import KeyedTable, TotalsTable, append_batch
from fundlens.warehouse.feed import AMEND, NEW, WITHDRAW, normalise_messages

_MICROSECOND = timedelta(microseconds=1)


class HourlyQualityJob(StreamingJob):
    """Maintains data quality metrics and a score per provider and UTC hour of ``sent_at``."""

    SCORES = KeyedTable("hourly_scores", ["provider", "hour_start"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Emit a row per new ``message_id`` and a row with a null id per new ``content`` hash.

        A message is a duplicate if its content was already seen for that provider and hour.
        """
        timestamped_df = stream_df.filter(
            present("sent_at") & F.col("change_type").isin(NEW, AMEND)
        )
        content_hash = F.unhex(F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS)), 256))
        dedup_keys = F.array(
            F.struct("message_id", F.lit(None).alias("content")),
            F.struct(F.lit(None).alias("message_id"), content_hash.alias("content")),
        )
        exploded_df = normalise_messages(timestamped_df).select(
            "provider",
            F.window("sent_at", "1 hour")["start"].alias("hour_start"),
            *(
                count.alias(check)
                for check, count in checks.row_issues(CLEAN_COLUMNS).items()
            ),
            F.inline(dedup_keys),
        )
        return deduplicate_stream(exploded_df)

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        keys = self.SCORES.keys
        is_message = present("message_id")
        metrics = {
            "total_records": F.count("message_id"),
            "missing_values": sum_if(is_message, F.col("missing_values")),
            "duplicates": F.count("message_id") - F.count("content"),
            "invalid_funding": sum_if(is_message, F.col("invalid_funding")),
            "date_nulls": sum_if(is_message, F.col("date_nulls")),
        }
        deltas_df = batch_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        hourly_df = self.SCORES.with_stored(
            version, deltas_df, keys, ("hour_start", "hour_start")
        )
        totals_df = hourly_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        self.SCORES.upsert(version, checks.with_score(totals_df))

    def result(self) -> DataFrame:
        return self.SCORES.read(self.store.current())


class TimelinessJob(StreamingJob):
    """Counts each provider's messages and redeliveries by timing category.

    A message is ``untimed``, ``early``, ``on_time`` or, if its delay exceeds ``limit``, ``late``.
    Messages that are not on time are also deduplicated and written to ``badly_timed``.
    """

    COUNTS = TotalsTable(
        "timeliness", ["provider", "timing"], ["deliveries", "max_delay_seconds"]
    )
    BADLY_TIMED = "badly_timed"

    def __init__(
        self, spark: SparkSession, output: str, limit: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, output)
        self._limit = limit

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Emit a row per new ``message_id`` and a subtotal row with a null id per updated group.

        A subtotal row holds the group's running count of ``deliveries``, including redeliveries.
        """
        delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
        timing = (
            F.when(delay_micros.isNull(), "untimed")
            .when(delay_micros < 0, "early")
            .when(delay_micros > self._limit // _MICROSECOND, "late")
            .otherwise("on_time")
        )
        flagged_message = F.when(timing != "on_time", F.struct(*stream_df.columns))
        classified_df = stream_df.withColumns(
            {
                "timing": timing,
                "delay_seconds": delay_micros / 1e6,
                "set_aside": flagged_message,
            }
        )
        group_keys = self.COUNTS.keys
        message_keys = [*group_keys, "message_id", "delay_seconds", "set_aside"]
        return (
            with_batch_clock(classified_df)
            .groupingSets([group_keys, message_keys], *message_keys)
            .agg(
                F.count(F.lit(1)).alias("deliveries"),
                is_first_arrival().alias("is_first"),
            )
            .filter(F.col("is_first") | ~present("message_id"))
        )

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        with cached(batch_df):
            flagged_df = batch_df.filter(present("set_aside"))
            flattened_df = flagged_df.select("set_aside.*", "timing", "delay_seconds")
            append_batch(version, self.BADLY_TIMED, flattened_df)
            counts_df = batch_df.groupBy(*self.COUNTS.keys).agg(
                F.count("message_id").alias("messages"),
                F.max("deliveries").alias("deliveries"),
                F.max("delay_seconds").alias("max_delay_seconds"),
            )
            self.COUNTS.add(version, counts_df)

    def set_aside(self) -> DataFrame:
        """Return deduplicated raw messages that were not on time, with ``timing`` and delay."""
        return self.store.read(self.BADLY_TIMED)

    def result(self) -> DataFrame:
        redeliveries = (F.col("deliveries") - F.col("messages")).alias("redeliveries")
        counts_df = self.COUNTS.read(self.store.current())
        return counts_df.select(
            *self.COUNTS.keys, "messages", redeliveries, "max_delay_seconds"
        )


class DeliverySessionsJob(StreamingJob):
    """Groups each provider's messages into sessions, split by inactivity longer than ``gap``.

    Spark's session windows require a watermark and would sort all of a provider's messages in one
    task. Instead, each batch is pre-aggregated into time buckets of length ``gap``, so all messages
    in a bucket share a session. The few resulting intervals are then merged with the provider's
    nearby sessions. A session merged into an earlier one remains as a tombstone with 0 messages.
    """

    SESSIONS = KeyedTable("sessions", ["provider", "first_sent"])

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, output)
        self._gap_micros = gap // _MICROSECOND

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated messages that have a provider and a send time."""
        valid_df = stream_df.filter(present("provider", "sent_at"))
        is_withdrawal = F.col("change_type").eqNullSafe(WITHDRAW).alias("withdraws")
        return deduplicate_stream(
            valid_df.select("message_id", "provider", "sent_at", is_withdrawal)
        )

    def apply(self, version: Version, batch_df: DataFrame) -> None:
        time_bucket = F.floor(F.unix_micros("sent_at") / self._gap_micros).alias("slot")
        buckets_df = batch_df.groupBy("provider", time_bucket).agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if("withdraws").alias("withdrawals"),
        )
        time_cols = ("first_sent", "last_sent")
        gap = self._gap_micros
        intervals_df = self.SESSIONS.with_stored(
            version, buckets_df, ["provider"], time_cols, gap
        )
        self.SESSIONS.upsert(version, self._changed_sessions(intervals_df))

    def result(self) -> DataFrame:
        return self.SESSIONS.read(self.store.current()).filter(F.col("messages") > 0)

    def _numbered(self, intervals_df: DataFrame) -> DataFrame:
        """Assign each interval a ``session`` number and flag session starts in ``opens``."""
        provider_window = Window.partitionBy("provider").orderBy("first_sent", "slot")
        previous_end = F.max("last_sent").over(
            provider_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_sent") - F.unix_micros(previous_end)
        return (
            intervals_df.filter(F.col("messages") > 0)
            .withColumn(
                "opens", F.coalesce(idle_micros > self._gap_micros, F.lit(True))
            )
            .withColumn("session", F.count_if("opens").over(provider_window))
        )

    def _changed_sessions(self, intervals_df: DataFrame) -> DataFrame:
        """Return sessions with new messages, plus tombstones for the sessions they supersede."""
        session_window = Window.partitionBy("provider", "session")
        is_session_start = F.col("opens")
        is_stored = ~present("slot")
        is_superseded = is_stored & (
            F.col("first_sent") > F.min("first_sent").over(session_window)
        )
        has_new_messages = ~F.bool_and(is_stored).over(session_window)
        merged_df = self._numbered(intervals_df).select(
            *self.SESSIONS.keys,
            F.max("last_sent").over(session_window).alias("last_sent"),
            *(
                F.when(is_session_start, F.sum(name).over(session_window))
                .otherwise(0)
                .alias(name)
                for name in ("messages", "withdrawals")
            ),
            (has_new_messages & (is_session_start | is_superseded)).alias("changed"),
        )
        return merged_df.filter("changed").drop("changed")
