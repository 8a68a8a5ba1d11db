"""Exact medians for groups of any size.

Spark's ``median`` collects a group's distinct values in one buffer. Here, one scan builds a
histogram to locate the bins containing each group's median, and a second scan fetches only the rows
in those bins. If there are still too many to sort, a finer histogram narrows them down first. The
bins are logarithmic and nested, so a window processes a bounded number of rows per group at every
step, regardless of how many values there are or how tightly they cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import present
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import LARGE_GROUP_ROWS
from fundlens.session import fits_broadcast
from fundlens.sources.scratch import materialise_with_metrics

_BINS_PER_LOG_UNIT = (2.0**8, 2.0**29)
_LOG_LOWER_BOUND = -746.0

# The candidates' rank offset (rows already excluded below them) and their group's total row count.
_RANK_COLUMNS = ("_below", "_size")


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    *,
    weight: Column | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Return the median of each group with a non-null ``value``, averaging the middle two."""
    low, high = F.col("low"), F.col("high")
    median = F.when(low == high, low).otherwise(low / 2 + high / 2)
    middle_df = middle_values(df, keys, value, weight=weight, few_values=few_values)
    return middle_df.select(*keys, median.alias(output_col))


def middle_values(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    *,
    weight: Column | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Return each group's ``low`` and ``high`` median, which are equal for an odd count.

    Values must be finite or null. Null keys form groups, and without keys the whole table is one
    group. ``weight`` is each row's frequency weight. ``df`` is scanned several times, unless
    ``few_values`` marks the values as low-cardinality, such as day counts.
    """
    values = df.select(
        *keys,
        value.cast("double").alias("_value"),
        (F.lit(1) if weight is None else weight).alias("_rows"),
    ).filter(present("_value"))
    candidates = values.withColumns(
        {"_below": F.lit(0), "_size": F.lit(None).cast("long")}
    )

    for resolution in () if few_values else _BINS_PER_LOG_UNIT:
        bin_id = F.floor(_log_scale(F.col("_value")) * resolution).alias("_cell")
        histogram = _sum_row_counts(candidates, *keys, *_RANK_COLUMNS, bin_id)
        median_bins, maxima = materialise_with_metrics(
            _filter_median_candidates(histogram, keys, "_cell"), rows=F.max("_rows")
        )
        # Salting can't split duplicates of a value, so pre-aggregate them if the join must shuffle.
        join_input = (
            values
            if fits_broadcast(median_bins)
            else _sum_row_counts(values, *keys, "_value")
        )
        candidates = skew_join(
            join_input.select("*", bin_id),
            median_bins.drop("_rows"),
            [*keys, "_cell"],
            spread_by=["_value"],
        )
        if (maxima["rows"] or 0) <= LARGE_GROUP_ROWS:
            return _select_middle_values(candidates, keys)
    return _select_middle_values(
        _sum_row_counts(candidates, *keys, *_RANK_COLUMNS, "_value"), keys
    )


def _sum_row_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("_rows").alias("_rows"))


def _log_scale(value: Column) -> Column:
    """An order-keeping scale on which neighbouring doubles are about equally far apart."""
    magnitude = F.log(F.abs(value)) - _LOG_LOWER_BOUND
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def _filter_median_candidates(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the one or two rows per group that cover its median ranks, with updated rank columns."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.col("_below")
    count = F.col("_rows")
    group_size = F.col("_size")
    ranked = counts.withColumns(
        {
            "_below": F.first(offset).over(running_window)
            + F.sum(count).over(running_window)
            - count,
            "_size": F.coalesce(group_size, F.sum(count).over(full_window)),
        }
    )
    return ranked.filter(
        (2 * offset <= group_size) & (2 * (offset + count) >= group_size)
    )


def _select_middle_values(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    middle_df = _filter_median_candidates(candidates, keys, "_value")
    return middle_df.groupBy(*keys).agg(
        F.min("_value").alias("low"), F.max("_value").alias("high")
    )
