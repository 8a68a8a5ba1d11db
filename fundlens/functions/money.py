"""Exact, order-independent sums and means of monetary amounts.

Summing doubles gives totals that vary with partitioning and can round to the wrong cent. Summing
decimals is exact, but several times slower, and fails on invalid amounts such as 1e300. Each amount
is therefore split into lots (multiples of 8,192 units), remaining units and billionths of a unit,
all stored as integer-valued doubles. These never overflow, and the units sum exactly for up to
2·10^12 rows and totals of 7·10^19. Decimal arithmetic is needed only once per group, to round.

    deals.groupBy("sector").agg(*money.partial_sums(amount)).select("sector", money.total())
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

LOTS_COLUMN = "_lots"
UNITS_COLUMN = "_units"
BILLIONTHS_COLUMN = "_billionths"
PARTIAL_SUM_COLUMNS = (LOTS_COLUMN, UNITS_COLUMN, BILLIONTHS_COLUMN)

_LOT_SIZE = 8192
_BILLION = 1e9


def split(amount: Column) -> tuple[Column, Column, Column]:
    """Split an amount into its nearest integer (lots and units) and a remainder in billionths."""
    units = F.rint(amount)
    remainder = amount - units
    is_whole_cents = (remainder == 0) | (F.rint(amount * 100) / 100 == amount)
    decimal_remainder = amount.try_cast("decimal(35,18)") - units.try_cast(
        "decimal(17,0)"
    )
    billionths = (
        F.when(is_whole_cents, F.rint(remainder * 100) * (_BILLION / 100))
        .when(F.abs(amount) < 0.001, amount * _BILLION)
        .otherwise(
            (decimal_remainder.cast("decimal(19,18)") * int(_BILLION)).cast("double")
        )
    )
    lots = F.rint(units / _LOT_SIZE)
    return lots, F.nanvl(units - lots * _LOT_SIZE, F.lit(0.0)), billionths


def partial_sums(amount: Column, weight: Column | None = None) -> list[Column]:
    """Return aggregates that sum each component of ``amount``, optionally weighted."""
    parts = (part if weight is None else part * weight for part in split(amount))
    return [
        F.sum(part).alias(name)
        for name, part in zip(PARTIAL_SUM_COLUMNS, parts, strict=True)
    ]


def merge_partial_sums(where: Column | None = None) -> list[Column]:
    """Return aggregates that roll up ``partial_sums``, optionally filtered by ``where``."""
    condition = F.lit(True) if where is None else where
    return [
        F.sum(F.when(condition, F.col(name))).alias(name)
        for name in PARTIAL_SUM_COLUMNS
    ]


def total(window: WindowSpec | None = None) -> Column:
    """Return the unrounded total of a group or a window of groups; null if there are no amounts."""
    lots, units, billionths = (
        F.col(n) if window is None else F.sum(n).over(window)
        for n in PARTIAL_SUM_COLUMNS
    )
    return lots * _LOT_SIZE + units + billionths / _BILLION


def total_or_zero(window: WindowSpec | None = None) -> Column:
    """Return ``total``, or 0 if there are no amounts."""
    return F.coalesce(total(window), F.lit(0.0))


def rounded_total(divisor: Column | int = 1) -> Column:
    """Divide the total by an integer and round once to two decimals, half away from zero.

    Dividing by the row count gives the mean, and dividing by 1,000,000 gives millions.
    """
    divisor_col = F.lit(divisor)
    billionth = F.lit("0.000000001").cast("decimal(9,9)")
    fraction = F.col(BILLIONTHS_COLUMN).try_cast("decimal(28,7)") * billionth
    lots, units = (
        F.col(name).try_cast("decimal(18,0)") for name in (LOTS_COLUMN, UNITS_COLUMN)
    )
    exact = (lots * _LOT_SIZE + units).try_cast("decimal(21,0)") + fraction.cast(
        "decimal(29,16)"
    )
    return F.coalesce(
        F.round(exact / divisor_col, 2).cast("double"), total() / divisor_col
    )
