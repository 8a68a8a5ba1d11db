"""Parsing and formatting of funding amounts."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.columns import is_finite
from fundlens.functions.text import WHITE_SPACE
from fundlens.schema import OTHER_ROUND_RANGE, ROUND_RANGES

DOLLAR = "$"
RUPEE = "₹"
CURRENCY_SYMBOLS = DOLLAR + RUPEE
CURRENCY_CODES = ("USD", "INR")
# Unit suffixes found in source amounts, mapped to their power of ten.
UNIT_EXPONENTS = {"K": 3, "Lakh": 5, "M": 6, "Cr": 7, "B": 9}

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_NUMBER = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"
)


def parse_amount(text: Column, symbols: str = CURRENCY_SYMBOLS) -> Column:
    """Parse ``text`` as a finite double, or return null. Negative zero is normalised to 0.

    Currency symbols, commas and whitespace are ignored at any position, so any digit grouping
    works and no currency is converted. The format is validated first because a plain cast would
    also accept ``1d``, ``0x1p3`` and ``nan``.
    """
    cleaned = F.translate(text, symbols + "," + WHITE_SPACE, "")
    numeric_text = F.get(F.regexp_extract_all(cleaned, F.lit(_DECIMAL_NUMBER), 0), 0)
    number = F.replace(numeric_text, F.lit("_")).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf)) + 0.0


def parse_scaled_amount(
    text: Column,
    units: Mapping[str, int] = UNIT_EXPONENTS,
    symbols: str = CURRENCY_SYMBOLS,
) -> Column:
    """Parse text such as ``$5.2M`` or ``INR 3.10 Cr`` as a finite, positive amount, or return null.

    Matching ignores ASCII case and no currency is converted. The unit is appended as an exponent,
    so the result is rounded once: ``4.35 Lakh`` is exactly 435000, unlike a product of doubles.
    """
    cleaned = F.translate(text, symbols + "," + WHITE_SPACE, "")
    pattern = rf"(?i)\A(?:{'|'.join(CURRENCY_CODES)})?([0-9]++\.?[0-9]*+|\.[0-9]++)"
    exponents = (
        F.when(cleaned.rlike(rf"{pattern}{re.escape(unit)}\z"), f"e{exponent}")
        for unit, exponent in {"": 0, **units}.items()
    )
    number = F.concat(
        F.regexp_extract(cleaned, pattern, 1), F.coalesce(*exponents)
    ).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(0.0))


def is_valid_amount(amount: Column) -> Column:
    """Return true for a finite, positive amount and false otherwise, including for null."""
    return amount.isNotNull() & (amount > 0) & (amount < math.inf)


def format_two_decimals(amount: Column, *, grouped: bool = False) -> Column:
    """Format an amount in fixed-point notation with two decimals, rounding half away from zero."""
    formatted = F.format_string("%,.2f" if grouped else "%.2f", F.round(amount, 2))
    return F.when(is_finite(amount), formatted)


def amount_styles(amount: Column) -> dict[str, Column]:
    """Return the amount in the four source formats, by name. ``parse_amount`` parses them all."""
    formatted = format_two_decimals(amount, grouped=True)
    return {
        "plain": F.regexp_replace(formatted, r",|0\z", ""),
        "dollar_cents": F.concat(F.lit(DOLLAR), formatted),
        "dollar_whole": F.concat(F.lit(DOLLAR), F.substring_index(formatted, ".", 1)),
        "rupee_cents": F.concat(F.lit(RUPEE), formatted),
    }


def expected_range(
    funding_round: Column, ranges: Mapping[str, tuple[float, float]] = ROUND_RANGES
) -> tuple[Column, Column]:
    """Return a round's expected min and max amount. Unknown and null rounds use a default range."""
    low, high = (F.lit(float(bound)) for bound in OTHER_ROUND_RANGE)
    for round_name, (min_amount, max_amount) in ranges.items():
        low = F.when(funding_round == round_name, float(min_amount)).otherwise(low)
        high = F.when(funding_round == round_name, float(max_amount)).otherwise(high)
    return low, high
