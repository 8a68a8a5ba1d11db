"""Column profiling and distribution drift between exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.cleaning.recipe import clean_with_currency
from fundlens.functions import money
from fundlens.functions.columns import most_frequent, sum_if
from fundlens.operators.frequencies import unpivot_columns, value_counts
from fundlens.sources.scratch import materialise

DRIFT_COLUMNS = ("sector", "city", "round", "investor", "country", "year")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as is: null count, exact distinct count, string lengths and mode."""
    value, row_count = F.col("value"), F.col("rows")
    counts = value_counts(df, df.columns)
    return counts.groupBy("column_name").agg(
        F.sum(row_count).alias("n_rows"),
        sum_if(value.isNull(), row_count).alias("nulls"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent(value, row_count).alias("top_value"),
        F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
    )


def compute_drift(
    baseline: DataFrame, new: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Count retained, added and removed values per column, with the total variation ``distance``.

    The distance is 0 for identical distributions, 1 if the inputs share no values, and null if
    either is empty. Null counts as one value.
    """
    combined = baseline.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new.select(*columns, F.lit(True).alias("is_new"))
    )
    counts = materialise(
        unpivot_columns(combined, columns, keep=["is_new"])
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .drop("value")
    )
    before, after, total_before, total_after = (
        F.col(name).cast("double")
        for name in ("before", "after", "all_before", "all_after")
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("before").alias("all_before"), F.sum("after").alias("all_after")
    )
    abs_diff_sum = F.sum(F.abs(before * total_after - after * total_before))
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.count_if((before > 0) & (after > 0)).alias("values_kept"),
            F.count_if((before == 0) & (after > 0)).alias("values_added"),
            F.count_if((before > 0) & (after == 0)).alias("values_gone"),
            F.try_divide(abs_diff_sum, 2 * F.max(total_before * total_after)).alias(
                "distance"
            ),
        )
    )


def currency_mix(raw: DataFrame) -> DataFrame:
    """Return clean deal counts and unconverted funding totals by year and source currency."""
    return (
        clean_with_currency(raw)
        .groupBy("year", "currency")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            *money.partial_sums(F.col("funding_amount"))
        )
        .select(
            "year",
            "currency",
            "deals",
            money.total().alias("face_total"),
            (money.total() / money.total(Window.partitionBy("year"))).alias(
                "share_of_year"
            ),
        )
    )
