"""Row numbering and ordering without shuffling a whole table or large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.operators.joins import null_safe_join
from fundlens.session import parallelism
from fundlens.sources.scratch import materialise

LARGE_GROUP_ROWS = 10_000
BUCKET = "_bucket"

_MAX_BUCKET_BITS = 20
_LARGE_GROUP_SAMPLE_ROWS = 100


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank``.

    Spark applies the window group limit within each input partition before the shuffle, so a large
    group shuffles only its top rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order``.

    This uses an aggregate rather than a window, so a hot key is partially aggregated before the
    shuffle, and a streaming query keeps one row of state per key.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def number_rows(
    rows: DataFrame,
    output_col: str,
    *,
    order_hash: Column | None = None,
    first: int = 1,
) -> DataFrame:
    """Number distinct rows consecutively from ``first``, ordered by a 64-bit hash.

    The hash, by default of the whole row, makes the numbers independent of partitioning and task
    retries. Its leading bits split the table into even buckets that are numbered in parallel.
    Only the bucket counts, at most 2^20 values, pass through a single task and are broadcast.
    """
    columns = [column(name) for name in rows.columns]
    hashed = rows.withColumn(
        "_hash", F.xxhash64(*columns) if order_hash is None else order_hash
    )
    bucketed = with_bucket(hashed, F.col("_hash"), parallelism(rows.sparkSession))
    numbered = with_global_row_number(
        bucketed, "_number", row_number_in_bucket("_hash", *columns), first
    )
    return numbered.select(F.col("_number").alias(output_col), *columns)


def with_bucket(rows: DataFrame, order_hash: Column, num_tasks: int) -> DataFrame:
    """Add the ``BUCKET`` column used by ``number_rows``, for callers with other per-bucket work."""
    bits = min(_MAX_BUCKET_BITS, (16 * num_tasks).bit_length())
    return rows.withColumn(BUCKET, F.shiftright(order_hash, 64 - bits))


def row_number_in_bucket(*order: Column | str) -> Column:
    """Return the 1-based row number within each ``BUCKET``."""
    return F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order))


def with_global_row_number(
    rows: DataFrame, output_col: str, local_number: Column, first: int = 1
) -> DataFrame:
    """Convert each row's ``BUCKET`` and its ``local_number`` within it to a global row number."""
    offset = F.sum("count").over(Window.orderBy(BUCKET)) - F.col("count")
    offsets = rows.groupBy(BUCKET).count().select(BUCKET, offset.alias("_offset"))
    global_number = F.col("_offset") + local_number + (first - 1)
    return (
        rows.join(F.broadcast(offsets), BUCKET)
        .withColumn(output_col, global_number)
        .drop(BUCKET, "_offset")
    )


def sequence_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    counted: Column | None = None,
    peek: str | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add a running count and an optional lead value within each group.

    Rows are sorted by ``order`` (ascending, nulls first), which must be unique within a group.
    Adds ``position``, the running count of rows where ``counted`` is true (by default all rows),
    and, if ``peek`` names a column, its value in the group's next row as ``next_<peek>``.

    Uses a plain window unless a group is large. In that case the table is range-partitioned into
    even slices that are windowed independently, and groups that span a slice boundary are corrected
    using a lookup table with at most two rows per slice.
    """
    increment = F.lit(1) if counted is None else counted.cast("int")
    lead_input = F.lit(0) if peek is None else F.col(peek)
    prepared = rows.withColumns(
        {"_step": increment, "_seen": F.struct(lead_input.alias("value"))}
    )
    if find_large_groups(rows, key, large_group_rows).isEmpty():
        sequenced = _sequence_with_window(prepared, [key], order)
    else:
        sequenced = _sequence_in_slices(prepared, key, order)
    lead_cols = [] if peek is None else [F.col("_next.value").alias(f"next_{peek}")]
    return sequenced.select(
        *rows.columns, F.col("_position").alias("position"), *lead_cols
    )


def find_large_groups(rows: DataFrame, key: str, large_group_rows: int) -> DataFrame:
    """Estimate from a sample which keys exceed ``large_group_rows`` rows, for choosing a plan."""
    sample_threshold = min(_LARGE_GROUP_SAMPLE_ROWS, large_group_rows)
    sampled_keys = rows.select(key).sample(sample_threshold / large_group_rows, seed=0)
    return (
        sampled_keys.groupBy(key)
        .count()
        .filter(F.col("count") > sample_threshold)
        .select(key)
    )


def _sequence_with_window(
    rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            "_position": F.sum("_step").over(running_window),
            "_next": F.lead("_seen").over(window),
        }
    )


def _sequence_in_slices(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialise the slices to keep them consistent across reads.
    partitioned = rows.repartitionByRange(
        4 * parallelism(rows.sparkSession), key, *order
    )
    sliced = materialise(partitioned.withColumn("_slice", F.spark_partition_id()))

    group_key = F.struct(key)
    slice_bounds = sliced.groupBy("_slice").agg(
        F.array(F.min(group_key), F.max(group_key)).alias("ends")
    )
    boundary_keys = F.broadcast(slice_bounds.select("_slice", F.inline("ends")))
    partial_aggregates = (
        null_safe_join(sliced, boundary_keys, [key, "_slice"], "semi")
        .groupBy(key, "_slice")
        .agg(
            F.sum("_step").alias("_step"),
            F.min_by("_seen", F.struct(*order)).alias("_seen"),
        )
    )
    corrections = _sequence_with_window(partial_aggregates, [key], ["_slice"]).select(
        key,
        "_slice",
        (F.col("_position") - F.col("_step")).alias("_before"),
        F.col("_next").alias("_after"),
    )
    sequenced = _sequence_with_window(sliced, [key, "_slice"], order)
    return null_safe_join(
        sequenced, F.broadcast(corrections), [key, "_slice"], "left"
    ).withColumns(
        {
            "_position": F.col("_position") + F.coalesce("_before", F.lit(0)),
            "_next": F.coalesce("_next", "_after"),
        }
    )
