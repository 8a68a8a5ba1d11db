"""General-purpose column expressions."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by exact name, escaping any dots or backticks from a CSV header."""
    return F.col("`" + name.replace("`", "``") + "`")


def present(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(operator.and_, (column(name).isNotNull() for name in names))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def sum_or_zero(count: Column) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum ``weight`` over matching rows (a weighted ``count_if``), returning 0 if none match."""
    return sum_or_zero(F.when(condition, weight))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot push one below a generator, so this explodes a single-element array.
    """
    return F.explode(F.array(expr))
