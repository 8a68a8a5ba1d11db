"""Read the input tables, which are stored in a single directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import core_count, estimated_bytes

_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_BYTES_TO_INSPECT = 16 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for text parsing, repartitioning it if needed to use all cores."""
    df = read_table(spark, data_dir, name)
    repartitioned_df = spread(df)
    if repartitioned_df is df or estimated_bytes(df) < _MIN_BYTES_TO_INSPECT:
        return repartitioned_df
    # A few large files may have enough row groups. Counting partitions reads only their footers.
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if 2 * non_empty_partitions > core_count(spark) else repartitioned_df


def spread(df: DataFrame) -> DataFrame:
    """Repartition a source that may have too few files and row groups to use all cores.

    Larger sources are returned unchanged to avoid shuffling a big table.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(core_count(df.sparkSession), size_bytes // _MIN_BYTES_PER_TASK)
    if (
        2 * (size_bytes // _ROW_GROUP_BYTES) > num_partitions
        or 2 * len(df.inputFiles()) > num_partitions
        or num_partitions < 2
    ):
        return df
    return df.repartition(num_partitions)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimiser knows to be empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def labels(spark: SparkSession, col_name: str, values: Sequence[str]) -> DataFrame:
    """Create a one-column DataFrame of labels a report must list even if absent from the input."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )
