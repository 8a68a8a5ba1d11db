"""Deduplicate a stream by detecting each row's first arrival.

Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, so one provider
stuck in a retry loop stalls the whole batch. An aggregation combines duplicates map-side instead.
It runs in update mode and tracks the earliest and latest batch timestamps for each row. The
timestamp is constant within a micro-batch, so the two are equal only on a row's first arrival.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_CLOCK = "_batch_clock"


def with_batch_clock(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp column required by ``is_first_arrival``."""
    return stream_df.withColumn(_BATCH_CLOCK, F.current_timestamp())


def is_first_arrival() -> Column:
    """Return an aggregate expression that is true for groups first seen in this micro-batch."""
    return F.min(_BATCH_CLOCK) == F.max(_BATCH_CLOCK)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Nulls compare equal."""
    flagged_df = (
        with_batch_clock(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_first_arrival().alias("_first"))
    )
    return flagged_df.filter("_first").drop("_first")
