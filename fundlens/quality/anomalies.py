"""Anomaly detection for the funding amounts of stored deals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.functions.amounts import expected_range
from fundlens.operators.joins import skew_join
from fundlens.operators.medians import exact_medians
from fundlens.schema import ROUND_RANGES
from fundlens.sources.scratch import materialise


def find_out_of_range(
    deals: DataFrame, ranges: Mapping[str, tuple[float, float]] = ROUND_RANGES
) -> DataFrame:
    """Return deals outside their round's range, with the ``side`` and the ``bound`` violated."""
    amount = F.col("funding_amount")
    low, high = expected_range(F.col("round"), ranges)
    return deals.filter(~amount.between(low, high)).select(
        "id",
        "round",
        amount,
        F.when(amount < low, "below").otherwise("above").alias("side"),
        F.when(amount < low, low).otherwise(high).alias("bound"),
    )


def find_outliers(
    deals: DataFrame, group_keys: Sequence[str] = ("round", "year"), limit: float = 5.0
) -> DataFrame:
    """Return deals more than ``limit`` median absolute deviations (MAD) from their group's median.

    Amounts are compared on a log scale, where a unit error is the same distance in any round, and
    with medians, which are robust to those errors. Groups with a MAD of zero yield no outliers.
    """

    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        medians = materialise(
            exact_medians(df, group_keys, F.col(input_col), output_col)
        )
        return skew_join(df, medians, group_keys, spread_by=["id"])

    residual = F.col("size") - F.col("typical")
    mad = F.col("spread")
    return (
        keep_positive_amounts(deals)
        .withColumn("size", F.log10("funding_amount"))
        .transform(with_median, "size", "typical")
        .withColumn("distance", F.abs(residual))
        .transform(with_median, "distance", "spread")
        .filter((mad > 0) & (F.col("distance") > limit * mad))
        .select(
            "id",
            *group_keys,
            "funding_amount",
            F.pow(10.0, "typical").alias("typical_amount"),
            F.try_divide(residual, mad).alias("deviation"),
        )
    )


def find_unit_errors(
    deals: DataFrame, limit: float = 5.0, tolerance: float = 2.0
) -> DataFrame:
    """Return outliers that scaling up or down by a ``factor`` of 100 or 1,000 would correct.

    Picks the factor that brings the amount closest to the group median. The ``repaired_amount``
    must be within ``tolerance`` median absolute deviations of that median. Other outliers may be
    genuine and are excluded.
    """
    amount = F.col("funding_amount")
    log_ratio = F.log10(amount) - F.log10("typical_amount")
    error_exponent = F.signum(log_ratio) * F.when(F.abs(log_ratio) < 2.5, 2).otherwise(
        3
    )
    remaining_deviation = F.col("deviation") * (
        1 - F.try_divide(error_exponent, log_ratio)
    )
    factor = F.pow(10.0, -error_exponent)
    return (
        find_outliers(deals, limit=limit)
        .filter(F.abs(remaining_deviation) <= tolerance)
        .select(
            "id",
            amount,
            factor.alias("factor"),
            (amount * factor).alias("repaired_amount"),
        )
    )
