"""Fast approximate aggregates from mergeable sketches, in one scan without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import text
from fundlens.functions.columns import present
from fundlens.operators.skew import find_frequent_values, merge_group

PERCENTILES = (1, 25, 50, 75, 90, 99)

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14


def amount_percentiles(
    deals: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate deal size percentiles per round and overall (scope ``all``) using KLL sketches.

    Each estimate is an amount from the input. With 99% confidence, its normalised rank error is
    below 3/``sketch_size``. Sketches are merged in two stages so that no single task receives a
    sketch from every input partition.
    """
    with_merge_group = deals.select("round", "funding_amount", merge_group())
    sketches = with_merge_group.groupBy("round", "group").agg(
        F.count(F.lit(1)).alias("deals"),
        F.kll_sketch_agg_double("funding_amount", sketch_size).alias("sketch"),
    )
    merged = F.kll_merge_agg_double("sketch", sketch_size)
    quantiles = F.kll_sketch_get_quantile_double(
        merged, F.lit([p / 100 for p in percentiles])
    )
    rolled_up = sketches.rollup("round").agg(
        F.when(F.grouping("round") == 1, "all").otherwise("round").alias("scope"),
        F.sum("deals").alias("deals"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("amounts"),
    )
    exploded = rolled_up.select("*", F.explode("amounts").alias("percentile", "amount"))
    return exploded.select("scope", "round", "percentile", "deals", "amount")


def activity_sketches(deals: DataFrame) -> DataFrame:
    """Count deals and build HyperLogLog sketches of companies and investors per sector and year."""

    def build_sketch(col_name: str) -> Column:
        # Hash values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(present(col_name), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
        )

    return (
        deals.filter(present("sector", "year"))
        .groupBy("sector", "year")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            build_sketch("company_name").alias("companies"),
            build_sketch("investor").alias("investors"),
        )
    )


def roll_up_activity(sketches: DataFrame) -> DataFrame:
    """Merge ``activity_sketches`` into distinct counts by sector-year, sector, year and overall."""
    measures = [
        F.coalesce(F.sum("deals"), F.lit(0)).alias("deals"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(f"approx_{col_name}")
            for col_name in ("companies", "investors")
        ),
    ]
    grouped = sketches.groupingSets(
        [("sector", "year"), ("sector",), ("year",)], "sector", "year"
    )
    return grouped.agg(*measures).unionByName(
        sketches.agg(*measures), allowMissingColumns=True
    )


def find_frequent_investors(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find investors that appear in at least ``min_share`` of the raw rows that have an investor.

    There are no false negatives, but investors slightly below the threshold may be included.
    """
    investor = text.null_if_empty(
        text.strip(text.null_if_missing_word(F.col("investor")))
    )
    return find_frequent_values(raw, investor, 0.9 * min_share).withColumnRenamed(
        "value", "investor"
    )
