"""Date parsing for the formats that providers use.

Each format is a full-match regex plus the order of its year, month and day capture groups.
Calendar validation is left to Spark's date cast, so results don't depend on the session's time
zone, locale or parser policy.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Sentinel values that source systems use for an unknown date.
PLACEHOLDER_DATES = ("1900-01-01", "1970-01-01", "2099-12-31", "9999-12-31")

_YEAR = "((?!0000)[0-9]{4})"
_NUMBER = "([0-9]{1,2})"
_MONTH_NAME = f"((?i:{'|'.join(MONTH_NAMES)}))"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


class DateFormat(NamedTuple):
    """A date regex, an optional replacement to year-month-day order, and a named-month flag."""

    pattern: str
    year_month_day: str | None = None
    month_is_named: bool = False


# In order of precedence: an ambiguous string is parsed with the first matching format.
DATE_FORMATS = {
    "iso": DateFormat(f"{_YEAR}-{_NUMBER}-{_NUMBER}"),
    "iso_time": DateFormat(f"{_YEAR}-{_NUMBER}-{_NUMBER} {_TIME}", "$1-$2-$3"),
    "month_first": DateFormat(f"{_NUMBER}/{_NUMBER}/{_YEAR}", "$3-$1-$2"),
    "day_first": DateFormat(f"{_NUMBER}/{_NUMBER}/{_YEAR}", "$3-$2-$1"),
    "named_month": DateFormat(
        f"{_NUMBER} {_MONTH_NAME} {_YEAR}", "$3-$2-$1", month_is_named=True
    ),
}


def parse_date_with_format(text: Column, format_name: str) -> Column:
    """Parse ``text`` with one format. Return null unless it fully matches and is a valid date."""
    date_format = DATE_FORMATS[format_name]
    anchored_pattern = rf"^{date_format.pattern}\z"
    reordered = text
    if date_format.year_month_day:
        reordered = F.regexp_replace(text, anchored_pattern, date_format.year_month_day)
    if date_format.month_is_named:
        parts = F.split(F.lower(reordered), "-")
        month = F.find_in_set(parts[1], F.lit(",".join(MONTH_NAMES)))
        reordered = F.concat_ws("-", parts[0], month, parts[2])
    return F.when(text.rlike(anchored_pattern), reordered.try_cast("date"))


def parse_date(text: Column, formats: Sequence[str] = tuple(DATE_FORMATS)) -> Column:
    """Parse ``text`` with the first of ``formats`` that succeeds, or return null."""
    return F.coalesce(*(parse_date_with_format(text, name) for name in formats))


def null_if_placeholder(date: Column) -> Column:
    """Replace placeholder dates with null."""
    return F.when(~date.isin(*PLACEHOLDER_DATES), date)


def to_iso_string(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``, dropping any time component."""
    return date.cast("date").cast("string")
