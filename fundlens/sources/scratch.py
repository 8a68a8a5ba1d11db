"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, lets them outlive any
executor, and gives the optimiser their true size when it decides whether to broadcast them.
"""

import tempfile
from contextlib import AbstractContextManager
from functools import lru_cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlens.session import temporary_settings
from fundlens.sources.files import Location

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _temporary_folder(
        spark, Path(tempfile.gettempdir()).resolve().as_uri(), "fundlens"
    )


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path for the job in the shared directory."""
    return output or f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory, cleaned up on application exit."""
    return f"{_temporary_folder(spark, shared_folder(spark), 'intermediates')}/{uuid4().hex}"


@lru_cache(maxsize=8)
def _temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    temp_dir = f"{parent}/{name}-{uuid4().hex}"
    Location(spark, temp_dir).create_temporary_folder()
    return temp_dir


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Files are kept until released or Spark exits."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialised_df] = path
    return materialised_df


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and also return aggregate metrics observed during the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialise(rows.observe(observation, *metric_cols)), observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and also return the row count."""
    materialised_df, metrics = materialise_with_metrics(rows, count=F.count(F.lit(1)))
    return materialised_df, metrics["count"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialise``. Others are ignored."""
    for df in dfs:
        if df in _FOLDERS:
            Location(df.sparkSession, _FOLDERS.pop(df)).remove_own_folder()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within this context, delete shuffle files after each action, not at garbage collection.

    This limits the peak disk usage of a chain of ``materialise`` steps to that of its largest step.
    """
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def zstd_compression(spark: SparkSession) -> AbstractContextManager:
    """Within this context, compress Parquet with Zstandard. Intended for write-heavy jobs."""
    return temporary_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"})
