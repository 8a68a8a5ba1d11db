"""Exact similarity join of investor portfolios using prefix filtering.

When portfolios are sorted by ascending company frequency, any two that meet the threshold must
share a company in their prefixes (Xiao et al., 2008). Only the prefixes are joined, so a company
funded by every investor generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.network.pairs import holdings
from fundlens.operators.joins import skew_join, tiled_join
from fundlens.operators.ordering import sequence_groups
from fundlens.sources.scratch import materialise

# Prevents floating-point error from pushing a bound past its exact integer value.
_EPSILON = 1e-9


def similar_portfolios(
    deals: DataFrame, min_similarity: float = 0.5, min_companies: int = 5
) -> DataFrame:
    """Return all investor pairs whose portfolios have at least the given Jaccard ``similarity``."""
    holdings_df = materialise(holdings(deals))
    sizes = holdings_df.groupBy("investor").agg(F.count(F.lit(1)).alias("size"))
    eligible = sizes.filter(F.col("size") >= min_companies)
    holdings_df = materialise(
        skew_join(holdings_df, eligible, ["investor"], spread_by=["company_name"])
    )
    candidates = materialise(
        _generate_candidate_pairs(_order_by_rarity(holdings_df), min_similarity)
    )

    pair_cols = ["small", "large", "small_size", "large_size"]
    small, large = (
        holdings_df.select(F.col("investor").alias(side), "company_name")
        for side in pair_cols[:2]
    )
    overlap = F.col("shared_companies")
    return (
        tiled_join(candidates, small, ["small"])
        .join(large, ["large", "company_name"])
        .groupBy(*pair_cols)
        .agg(F.count(F.lit(1)).alias("shared_companies"))
        .select(
            F.least("small", "large").alias("investor_a"),
            F.greatest("small", "large").alias("investor_b"),
            overlap,
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def _order_by_rarity(holdings_df: DataFrame) -> DataFrame:
    investor_counts = holdings_df.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("backers")
    )
    with_counts = skew_join(
        holdings_df, investor_counts, ["company_name"], spread_by=["investor"]
    )
    ordered = sequence_groups(with_counts, "investor", ["backers", "company_name"])
    return materialise(ordered.filter(F.col("backers") > 1))


def _generate_candidate_pairs(ordered: DataFrame, threshold: float) -> DataFrame:
    """Return the (``small``, ``large``) portfolio pairs that could meet the threshold."""

    def select_prefix(side: str, min_overlap: Column) -> DataFrame:
        prefix_length = F.col("size") - F.ceil(min_overlap - _EPSILON) + 1
        return ordered.filter(F.col("position") <= prefix_length).select(
            "company_name",
            F.col("investor").alias(side),
            F.col("size").alias(f"{side}_size"),
        )

    small = select_prefix("small", F.col("size") * 2 * threshold / (1 + threshold))
    large = select_prefix("large", F.col("size") * threshold)
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    tie_break = F.when(small_size == large_size, F.col("small") < F.col("large"))
    return (
        tiled_join(small, large, ["company_name"])
        .filter(tie_break.otherwise(small_size < large_size))
        .filter(small_size >= threshold * large_size - _EPSILON)
        .drop("company_name")
        .distinct()
    )
