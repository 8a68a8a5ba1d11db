"""Individual cleaning steps as DataFrame transformations. Other columns pass through unchanged."""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import text
from fundlens.functions.amounts import CURRENCY_SYMBOLS, is_valid_amount, parse_amount
from fundlens.functions.columns import column, prevent_filter_pushdown
from fundlens.functions.dates import to_iso_string, parse_date

# Investor names keep their original case because they often contain acronyms.
TITLE_CASED_COLUMNS = ("company_name", "sector", "city", "round", "country")
STRICT_DATE_FORMATS = ("iso",)


def null_missing_words(
    rows: DataFrame,
    words: Sequence[str] = text.NULL_MARKERS,
    untouched: Collection[str] = (),
) -> DataFrame:
    """Replace null markers such as ``N/A`` with null in string columns not in ``untouched``."""
    names = _text_columns(rows, untouched)
    markers = [F.lit(marker) for marker in words]
    return _transform_columns(
        rows, names, lambda value: text.null_if_missing_word(value, markers)
    )


def strip_text(rows: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Trim leading and trailing whitespace in string columns not in ``untouched``."""
    return _transform_columns(rows, _text_columns(rows, untouched), text.strip)


def null_empty_text(rows: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null in string columns not in ``untouched``."""
    return _transform_columns(rows, _text_columns(rows, untouched), text.null_if_empty)


def title_case_names(
    rows: DataFrame, names: Collection[str] = TITLE_CASED_COLUMNS
) -> DataFrame:
    """Title-case the named columns, skipping any that are missing."""
    return _transform_columns(
        rows, (name for name in rows.columns if name in names), text.title_case
    )


def type_amounts(rows: DataFrame, symbols: str = CURRENCY_SYMBOLS) -> DataFrame:
    """Parse ``funding_amount``, if present, as a double. Unparseable values become null."""
    names = {"funding_amount"} & set(rows.columns)
    return _transform_columns(
        rows, names, lambda value: prevent_filter_pushdown(parse_amount(value, symbols))
    )


def type_dates(
    rows: DataFrame, formats: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Parse the already trimmed ``date`` column, if present. Unparseable values become null."""
    return _transform_columns(
        rows, {"date"} & set(rows.columns), lambda value: parse_date(value, formats)
    )


def add_year(rows: DataFrame) -> DataFrame:
    """Derive the calendar ``year`` from the parsed ``date`` column, if present."""
    return rows.withColumn("year", F.year("date")) if "date" in rows.columns else rows


def dates_as_text(rows: DataFrame) -> DataFrame:
    """Format the parsed ``date`` as ``YYYY-MM-DD``, for consumers without a date type."""
    return rows.withColumn("date", to_iso_string(F.col("date")))


def drop_null_amounts(rows: DataFrame) -> DataFrame:
    """Drop rows whose amount was missing or unparseable."""
    return rows.filter(F.col("funding_amount").isNotNull())


def keep_positive_amounts(rows: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive amount."""
    return rows.filter(is_valid_amount(F.col("funding_amount")))


def _text_columns(rows: DataFrame, untouched: Collection[str]) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in untouched
    ]


def _transform_columns(
    rows: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns({name: func(column(name)) for name in names})
