"""Cleaning pipeline: normalise rows, deduplicate them and drop null or invalid amounts.

Step order determines the reported counts. Duplicates are identified after normalisation, so
``$1,000`` and ``1000.00`` are the same deal. They are counted before amounts are validated, so two
identical rows with amount 0 count as one duplicate and one invalid amount.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning import steps
from fundlens.functions.amounts import CURRENCY_SYMBOLS, DOLLAR, RUPEE
from fundlens.functions.columns import column, sum_or_zero
from fundlens.functions.text import NULL_MARKERS

ROW_COUNT_COLUMN = "_copies"


@dataclass(frozen=True)
class CleaningRules:
    """Source-specific cleaning configuration."""

    missing_words: Sequence[str] = NULL_MARKERS
    currency_symbols: str = CURRENCY_SYMBOLS
    date_formats: Sequence[str] = steps.STRICT_DATE_FORMATS
    title_cased: Sequence[str] = steps.TITLE_CASED_COLUMNS


STANDARD_RULES = CleaningRules()


def normalise(
    raw: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    *,
    untouched: Collection[str] = ()
) -> DataFrame:
    """Normalise strings, parse the amount and date, and add ``year``. No rows are dropped.

    String columns outside the deal schema are also cleaned, with their case preserved. List them
    in ``untouched`` to exclude them from cleaning.
    """
    return (
        raw.transform(steps.null_missing_words, rules.missing_words, untouched)
        .transform(steps.type_amounts, rules.currency_symbols)
        .transform(steps.strip_text, untouched)
        .transform(steps.null_empty_text, untouched)
        .transform(steps.type_dates, rules.date_formats)
        .transform(steps.add_year)
        .transform(steps.title_case_names, rules.title_cased)
    )


def get_valid_rows(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return cleaned deals without deduplicating, for callers that group the rows anyway."""
    return steps.keep_positive_amounts(normalise(raw, rules))


def clean(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Deduplicate normalised rows with a positive amount. Shuffles once, after map-side combine."""
    return get_valid_rows(raw, rules).distinct()


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``ROW_COUNT_COLUMN``."""
    return df.groupBy(*map(column, df.columns)).agg(
        F.count(F.lit(1)).alias(ROW_COUNT_COLUMN)
    )


def funnel_counts() -> list[Column]:
    """Build input, dropped and output counts over ``count_row_occurrences`` of normalised rows."""
    amount = F.col("funding_amount")
    row_count = F.col(ROW_COUNT_COLUMN)
    return [
        sum_or_zero(row_count).alias("rows_in"),
        sum_or_zero(row_count - 1).alias("duplicates_removed"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if(amount <= 0).alias("invalid_amounts"),
        F.count_if(amount > 0).alias("rows_out"),
    ]


def funnel(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return one row with counts of input rows, rows dropped at each step and output rows."""
    return count_row_occurrences(normalise(raw, rules)).agg(*funnel_counts())


def amount_rejection_reason(amount: Column) -> Column:
    """Return the rejection reason for a parsed amount, or null if it is valid."""
    return F.when(amount.isNull(), "null_amount").when(amount <= 0, "invalid_amount")


def clean_with_currency(
    raw: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Clean deals and add a ``currency`` column inferred from the raw amount strings.

    The currency is ``rupee`` if any of a deal's raw rows has the rupee sign, otherwise ``dollar``
    if any has the dollar sign, and otherwise ``unmarked``.
    """
    raw_amount = F.col("funding_amount")
    currency_flags = {
        "_rupee": raw_amount.contains(RUPEE),
        "_dollar": raw_amount.contains(DOLLAR),
    }
    valid_rows = get_valid_rows(raw.withColumns(currency_flags), rules)
    currency = (
        F.when(F.bool_or("_rupee"), "rupee")
        .when(F.bool_or("_dollar"), "dollar")
        .otherwise("unmarked")
    )
    deal_cols = (
        column(name) for name in valid_rows.columns if name not in currency_flags
    )
    return valid_rows.groupBy(*deal_cols).agg(currency.alias("currency"))
