"""Spark session creation, with helpers for partition sizing, caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ROWS_PER_TASK = 200_000

_STORED_BYTES_PER_TASK = 16 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. Without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("fundlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the session can run concurrently."""
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of shuffle partitions and cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from file sizes. No data is read."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partitions_for_size(rows: DataFrame) -> int:
    """Return a partition count based on the size of stored ``rows``, at least one per core."""
    spark = rows.sparkSession
    target_partitions = max(
        estimated_bytes(rows) // _STORED_BYTES_PER_TASK, core_count(spark)
    )
    return min(target_partitions, parallelism(spark))


def partitions_for_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and lets each partition sort in memory."""
    return max(rows // ROWS_PER_TASK + 1, core_count(spark))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse inside a block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run a few independent Spark actions concurrently to avoid leaving cores idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
