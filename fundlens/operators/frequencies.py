"""Value counts for multiple columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.sources.tables import labels


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name``, ``value`` as a string, and ``rows`` = 1.

    Each column also gets a placeholder row with a null value and ``rows`` = 0, so that it appears
    in reports even if the table is empty.
    """
    string_df = df.select(
        *keep, *(column(name).cast("string").alias(name) for name in columns)
    )
    unpivoted = string_df.unpivot(
        list(keep), list(map(column, columns)), "column_name", "value"
    )
    placeholders = labels(df.sparkSession, "column_name", columns).withColumn(
        "rows", F.lit(0)
    )
    return unpivoted.withColumn("rows", F.lit(1)).unionByName(
        placeholders, allowMissingColumns=True
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value``. The null value is always included."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
