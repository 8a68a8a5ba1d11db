"""Profiling of raw amount, date and name values, and of how cleaning changes them.

Each report aggregates to distinct values first and parses only those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import TITLE_CASED_COLUMNS
from fundlens.functions import text
from fundlens.functions.amounts import parse_amount
from fundlens.functions.columns import present, sum_if, sum_or_zero
from fundlens.functions.dates import DATE_FORMATS, to_iso_string, parse_date_with_format
from fundlens.operators.frequencies import value_counts
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise

TEXT_COLUMNS = ("company_name", "sector", "city", "round", "investor", "country")


def profile_amounts(raw_df: DataFrame) -> DataFrame:
    """Return each distinct amount string with its row count, parsed value and parse outcome."""
    amount = F.col("amount")
    outcome = (
        F.when(amount > 0, "positive")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
        .otherwise("unreadable")
    )
    return (
        _value_counts(raw_df, "funding_amount", "amount_text")
        .withColumn("amount", parse_amount(F.col("amount_text")))
        .withColumn("outcome", outcome)
    )


def profile_dates(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count, first matching format and date."""
    candidates_df = _with_date_candidates(
        _value_counts(raw_df, "date", "date_text"), "date_text"
    )
    parsed_date = F.coalesce(*DATE_FORMATS)
    first_format = F.coalesce(*(F.when(present(name), name) for name in DATE_FORMATS))
    return candidates_df.select(
        "date_text",
        "n_rows",
        first_format.alias("date_format"),
        parsed_date.alias("parsed_date"),
        F.year(parsed_date).alias("year"),
        to_iso_string(parsed_date).alias("iso_date"),
    )


def infer_date_format_by_group(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the date format that parses the most rows per group, breaking ties by precedence.

    A row counts towards every format that parses it. ``parsed`` is the number of rows the inferred
    format parses, and ``lost`` is the number that only other formats parse.
    """
    candidates_df = _with_date_candidates(raw_df.groupBy(*by, "date").count(), "date")
    count = F.col("count")
    format_counts_df = candidates_df.groupBy(*by).agg(
        sum_or_zero(count).alias("n_rows"),
        sum_if(F.coalesce(*DATE_FORMATS).isNotNull(), count).alias("readable"),
        *(sum_if(present(name), count).alias(name) for name in DATE_FORMATS),
    )
    max_count = F.greatest(*DATE_FORMATS)
    best_format = F.coalesce(
        *(F.when(F.col(name) == max_count, name) for name in DATE_FORMATS)
    )
    return format_counts_df.select(
        *by,
        F.when(max_count > 0, best_format).alias("date_format"),
        "n_rows",
        max_count.alias("parsed"),
        (F.col("readable") - max_count).alias("lost"),
    )


def infer_date_formats(raw_df: DataFrame) -> list[str]:
    """Return the best table-wide format as a list for ``CleaningRules``; empty if none matches."""
    best_format = infer_date_format_by_group(raw_df).first()["date_format"]
    return [best_format] if best_format else []


def parse_dates_by_group_format(raw_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``parsed_date`` to each row, trying its group's inferred ``date_format`` first.

    For example, ``03/04/2020`` is 3 April for a day-first source. ``is_reinterpreted`` flags rows
    whose date this changes. Dates that don't match the inferred format fall back to the others.
    """
    formats_df = materialise(
        infer_date_format_by_group(raw_df, by).select(*by, "date_format")
    )
    candidates_df = _with_date_candidates(
        skew_join(raw_df, formats_df, by, spread_by=raw_df.columns), "date"
    )
    preferred_dates = (
        F.when(F.col("date_format") == name, F.col(name)) for name in DATE_FORMATS
    )
    parsed_date = F.coalesce(*preferred_dates, *DATE_FORMATS)
    return candidates_df.select(
        *raw_df.columns,
        "date_format",
        parsed_date.alias("parsed_date"),
        (~parsed_date.eqNullSafe(F.coalesce(*DATE_FORMATS))).alias("is_reinterpreted"),
    )


def audit_text_cleanup(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count, per column, the rows each cleaning step changes and distinct values before/after."""
    value, stripped, final, row_count = map(
        F.col, ("value", "stripped", "final", "rows")
    )
    is_null_marker = value.isin(*text.NULL_MARKERS)
    recased = F.when(
        F.col("column_name").isin(*TITLE_CASED_COLUMNS), text.title_case(stripped)
    )
    stages_df = (
        value_counts(raw_df, columns)
        .withColumn(
            "stripped", text.null_if_empty(text.strip(text.null_if_missing_word(value)))
        )
        .withColumn("final", recased.otherwise(stripped))
    )
    return stages_df.groupBy("column_name").agg(
        sum_if(value.isNull(), row_count).alias("already_null"),
        sum_if(is_null_marker, row_count).alias("token_nulls"),
        sum_if(~is_null_marker & stripped.isNull(), row_count).alias("blank_nulls"),
        sum_if(stripped != value, row_count).alias("trimmed"),
        sum_if(final != stripped, row_count).alias("recased"),
        F.count(value).alias("distinct_before"),
        F.count_distinct(final).alias("distinct_after"),
    )


def _value_counts(raw_df: DataFrame, col_name: str, alias: str) -> DataFrame:
    non_null_df = raw_df.filter(present(col_name))
    return non_null_df.groupBy(F.col(col_name).alias(alias)).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _with_date_candidates(df: DataFrame, col_name: str) -> DataFrame:
    """Add one column per date format, holding ``col_name`` parsed with that format."""
    candidates = {
        fmt: parse_date_with_format(F.col("_stripped"), fmt) for fmt in DATE_FORMATS
    }
    return df.withColumn("_stripped", text.strip(F.col(col_name))).withColumns(
        candidates
    )
