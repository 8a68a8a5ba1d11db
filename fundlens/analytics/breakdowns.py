"""Exact funding statistics by sector, year and round."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.analytics.insights import aggregate_funding
from fundlens.functions import money
from fundlens.operators.joins import null_safe_join
from fundlens.operators.medians import exact_medians


def deal_size_stats(
    deals: DataFrame, keys: Sequence[str] = ("sector", "round")
) -> DataFrame:
    """Compute the unrounded minimum, maximum, mean and median amount per group."""
    amount = F.col("funding_amount")
    group_stats = deals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deals"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        *money.partial_sums(amount),
    )
    with_mean = group_stats.withColumn(
        "mean_amount", money.total() / F.col("deals")
    ).drop(*money.PARTIAL_SUM_COLUMNS)
    return null_safe_join(
        with_mean, exact_medians(deals, keys, amount, "median_amount"), keys
    )


def funding_cube(
    deals: DataFrame, keys: Sequence[str] = ("sector", "year", "round")
) -> DataFrame:
    """Aggregate funding over every subset of ``keys``.

    ``level`` is the grouping ID: one bit is set per rolled-up key, with the first key as the most
    significant bit. It distinguishes subtotal rows from groups whose key is null in the data.
    """
    cube = (
        aggregate_funding(deals, *keys, "company_name")
        .cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("deals").alias("deals"),
            F.count_distinct("company_name").alias("funded_companies"),
            *money.merge_partial_sums(),
        )
    )
    return cube.select(
        "level",
        *keys,
        "deals",
        "funded_companies",
        money.total().alias("total_funding"),
        (money.total() / F.col("deals")).alias("avg_funding"),
    )
