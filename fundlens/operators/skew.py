"""Skew detection: frequent values and hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import parallelism

# A hot key has as many rows as this many average tasks; that share is clamped to HOT_SHARES.
HOT_TASKS = 4
HOT_SHARES = (0.0001, 0.005)

# With this many counters per reportable value, a frequent-items sketch has an error of less than a
# fifth of the reporting threshold.
_COUNTERS_PER_VALUE = 16
_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return each partition's ``group`` for the first stage of the sketch merge."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("group")


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the non-null values that make up about ``min_share`` or more of the non-null rows.

    Columns: ``value``, ``approx_rows`` and the exact ``total_rows``. Counts never underestimate,
    and overestimate by less than a fifth of ``min_share`` of the total. Only fixed-size sketches
    are shuffled, and they are merged in two stages so no task receives one from every partition.
    """
    max_values = math.ceil(1 / min_share)
    num_counters = max_values * _COUNTERS_PER_VALUE
    sketches = (
        df.select(value.alias("value"), merge_group())
        .groupBy("group", F.col("value").isNotNull().alias("known"))
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("value").alias("rows"),
        )
    )
    estimate_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * max_values})"
    return (
        sketches.filter(F.col("rows") > 0)
        .groupBy("known")
        .agg(F.expr(estimate_sql).alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("value", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that is too large for one task to its number of salt buckets.

    The share threshold falls as parallelism grows; its lower bound caps the result at 10,000 keys.
    """
    num_tasks = parallelism(df.sparkSession)
    min_share = min(max(HOT_TASKS / num_tasks, HOT_SHARES[0]), HOT_SHARES[1])
    frequent_keys = find_frequent_values(df, F.xxhash64(*keys), min_share).collect()
    num_salts_by_hash = {
        row.value: math.ceil(4 * num_tasks * row.approx_rows / row.total_rows)
        for row in frequent_keys
    }
    return {
        key_hash: count for key_hash, count in num_salts_by_hash.items() if count > 1
    }
