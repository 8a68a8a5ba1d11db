"""Sampling deals for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.draws import KeyedRandom
from fundlens.operators.joins import null_safe_join
from fundlens.operators.ordering import top_per_group


def stratified_sample(
    deals: DataFrame,
    strata: Sequence[str] = ("sector", "round"),
    size: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible sample of ``size`` deals per stratum, keeping smaller strata in full.

    ``weight`` is the sampling weight: ``stratum_rows`` divided by the stratum's sample size.
    """
    random_key = KeyedRandom(seed, "id").bits("audit sample")
    sample = top_per_group(deals, strata, [random_key, "id"], size).drop("rank")
    stratum_sizes = deals.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return null_safe_join(sample, stratum_sizes, strata).withColumn("weight", weight)
