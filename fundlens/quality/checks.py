"""Data quality checks and the overall quality score for any table of typed deals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.recipe import ROW_COUNT_COLUMN, count_row_occurrences
from fundlens.functions import money
from fundlens.functions.amounts import is_valid_amount
from fundlens.functions.columns import column, sum_or_zero
from fundlens.operators.medians import middle_values
from fundlens.schema import REQUIRED_COLUMNS
from fundlens.session import fits_broadcast
from fundlens.sources.scratch import materialise
from fundlens.sources.tables import labels

FULL_SCORE = 100
ISSUE_COUNTS = ("duplicates", "invalid_funding", "date_nulls", "missing_values")

_AUDIT_COUNTS = (
    "total_records",
    "missing_values",
    "duplicates",
    "invalid_funding",
    "negative_funding",
    "zero_funding",
    "date_nulls",
)


def missing_columns(df: DataFrame) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-sensitive."""
    return [name for name in REQUIRED_COLUMNS if name not in df.columns]


def row_issues(columns: Sequence[str]) -> dict[str, Column]:
    """Return a per-row issue count for each check, with nulls counted across ``columns``."""
    amount = F.col("funding_amount")
    conditions = {
        "invalid_funding": amount <= 0,
        "negative_funding": amount < 0,
        "zero_funding": amount == 0,
        "date_nulls": F.col("date").isNull(),
    }
    return {
        "missing_values": sum(column(name).isNull().cast("int") for name in columns),
        **{
            check: F.when(condition, 1).otherwise(0)
            for check, condition in conditions.items()
        },
    }


def issue_count_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for ``total_records`` and the sum of each count in ``row_issues``."""
    totals = (
        sum_or_zero(count).alias(check) for check, count in row_issues(columns).items()
    )
    return [F.count(F.lit(1)).alias("total_records"), *totals]


def count_issues(deals: DataFrame) -> DataFrame:
    """Return one row with ``total_records`` and the issue count of each row-level check."""
    return deals.agg(*issue_count_aggregates(deals.columns))


def nulls_by_column(columns: Sequence[str]) -> Column:
    """Return an aggregate that maps each column name to its null count, including zeros."""
    counts = (F.count_if(column(name).isNull()) for name in columns)
    return F.map_from_arrays(F.lit(list(columns)), F.array(*counts))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the duplicate count in one row. Three identical rows count as two ``duplicates``."""
    return count_row_occurrences(df).agg(
        sum_or_zero(F.col(ROW_COUNT_COLUMN) - 1).alias("duplicates")
    )


def find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return stored rows with a repeated hash, or all rows if those hashes can't be broadcast."""
    row_hash = F.xxhash64(*map(column, df.columns))
    counts = df.groupBy(row_hash.alias("_digest")).count()
    duplicate_hashes = materialise(counts.filter("count > 1").drop("count"))
    if not fits_broadcast(duplicate_hashes):
        return df
    return df.join(F.broadcast(duplicate_hashes), row_hash == F.col("_digest"), "semi")


def count_records_by(deals: DataFrame, column_name: str) -> DataFrame:
    """Count ``records`` per non-null value of a column, most frequent first."""
    counts = deals.groupBy(column_name).agg(F.count(column_name).alias("records"))
    return counts.filter(F.col("records") > 0).orderBy(F.desc("records"), column_name)


def amount_summary(weight: Column | None = None) -> list[Column]:
    """Aggregate ``min_amount`` and ``max_amount`` to the cent, plus the inputs to ``with_mean``."""
    amount = F.col("funding_amount")
    return [
        F.round(F.min(amount), 2).alias("min_amount"),
        F.round(F.max(amount), 2).alias("max_amount"),
        F.sum(F.when(amount.isNotNull(), 1 if weight is None else weight)).alias(
            "_amounts"
        ),
        *money.partial_sums(amount, weight),
    ]


def with_mean(summaries: DataFrame) -> DataFrame:
    """Add ``mean_amount``, rounded to the cent, to rows aggregated with ``amount_summary``."""
    mean = money.rounded_total(F.col("_amounts"))
    return summaries.withColumn("mean_amount", mean).drop(
        "_amounts", *money.PARTIAL_SUM_COLUMNS
    )


def amount_statistics(deals: DataFrame) -> DataFrame:
    """Return one row with the min, max and mean amount to the cent, or nulls if there are none."""
    return with_mean(deals.agg(*amount_summary()))


def median_amount(
    deals: DataFrame, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the exact ``median_amount`` per group, to the cent; always one row without keys."""
    middle = middle_values(deals, keys, F.col("funding_amount"), weight=weight)
    exploded = middle.select(*keys, F.explode(F.array("low", "high")).alias("amount"))
    sums = exploded.groupBy(*keys).agg(*money.partial_sums(F.col("amount")))
    return sums.select(*keys, money.rounded_total(2).alias("median_amount"))


def score(issue_count: Column) -> dict[str, Column]:
    """Return the ``quality_score`` and ``status`` expressions for an issue count.

    Each issue deducts one point regardless of table size, so the issue count is more informative
    than the score on large tables. An invalid date deducts three: it counts as a null date, a
    missing ``date`` and a missing ``year``.
    """
    return {
        "quality_score": F.greatest(FULL_SCORE - issue_count, F.lit(0)).cast("long"),
        "status": F.when(issue_count == 0, "PASS").otherwise("WARN"),
    }


def with_score(counts: DataFrame) -> DataFrame:
    """Add ``issues``, ``quality_score`` and ``status`` to rows that have the ``ISSUE_COUNTS``."""
    issue_count = sum(F.col(name) for name in ISSUE_COUNTS)
    return counts.withColumn("issues", issue_count).withColumns(score(F.col("issues")))


def audit(deals: DataFrame) -> DataFrame:
    """Return one row with a table's audit counts, total issues, quality score and status."""
    return with_score(_audit_distinct_rows(deals).agg(*_audit_count_aggregates()))


def audit_before_and_after(normalised: DataFrame) -> DataFrame:
    """Return the audit and amount statistics of normalised rows ``before`` and ``after`` cleaning.

    Rows are deduplicated once, and both stages are derived from a few metrics per distinct row.
    Before cleaning, a row is weighted by its occurrence count; afterwards it counts once if its
    amount is valid.
    """
    valid_flag = is_valid_amount(F.col("funding_amount")).cast("long")
    weights = F.create_map(
        F.lit("before"), ROW_COUNT_COLUMN, F.lit("after"), valid_flag
    )
    metrics = materialise(_audit_distinct_rows(normalised))
    staged = metrics.select(
        F.explode(weights).alias("stage", ROW_COUNT_COLUMN),
        *metrics.drop(ROW_COUNT_COLUMN).columns
    ).filter(F.col(ROW_COUNT_COLUMN) > 0)

    counts = staged.groupBy("stage").agg(
        *_audit_count_aggregates(), *amount_summary(F.col(ROW_COUNT_COLUMN))
    )
    medians = median_amount(staged, ["stage"], F.col(ROW_COUNT_COLUMN))
    stages = labels(normalised.sparkSession, "stage", ["before", "after"])
    summary = stages.join(with_mean(counts), "stage", "left").join(
        medians, "stage", "left"
    )
    return with_score(summary.fillna(0, _AUDIT_COUNTS))


def _audit_distinct_rows(deals: DataFrame) -> DataFrame:
    """Return the occurrence count, amount and issue counts of each distinct row."""
    issue_counts = (
        count.alias(check) for check, count in row_issues(deals.columns).items()
    )
    return count_row_occurrences(deals).select(
        ROW_COUNT_COLUMN, "funding_amount", *issue_counts
    )


def _audit_count_aggregates() -> list[Column]:
    occurrences = F.col(ROW_COUNT_COLUMN)
    record_counts = {"total_records": occurrences, "duplicates": occurrences - 1}
    return [
        sum_or_zero(record_counts.get(name, F.col(name) * occurrences)).alias(name)
        for name in _AUDIT_COUNTS
    ]
