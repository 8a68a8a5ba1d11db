"""Helpers for running vectorised code in Spark tasks on size-bounded sub-batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.sources.files import Location
from fundlens.sources.scratch import scratch_path

SUB_BATCH_BYTES = 512 * 1024
BATCH_BYTES = 6 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{scratch_path(spark)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())


def _wrap_batch_function(
    spark: SparkSession, function: Callable[[Iterable], Iterable]
) -> Callable:
    """Prepare a batch iterator function to run on executors with bounded memory.

    Several copies of each batch are held off-heap, so the batch size defaults to ``BATCH_BYTES``
    unless the session sets one. Workers are reused, so unused memory is released after each task.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library using ``mapInArrow``."""
    return df.mapInArrow(_wrap_batch_function(df.sparkSession, function), schema)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Group rows by an integer ``key``, and apply ``function`` to many groups at once.

    ``function`` receives each batch and its group offsets from ``rebatch_by_key``. The caller must
    keep each group small enough for a task.
    """

    def apply(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_key(batches, key):
            yield from function(batch, offsets)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches and their group offsets, keeping consecutive rows with equal keys together."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), starts
        pending = [combined.slice(starts[-1])]
    if pending and len(pending[0]):
        yield pending[0], np.array([0, len(pending[0])])


def make_text_udf(
    spark: SparkSession,
    function: Callable[[list[bytes]], pa.Array],
    result_type: str,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to each sub-batch of a ``utf8_bytes`` column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in sub_batch_slices(texts, sub_batch_bytes):
                yield function(texts[rows].to_pylist())

    return F.arrow_udf(_wrap_batch_function(spark, apply), result_type)


def sub_batch_slices(
    texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of roughly ``target_bytes`` each, without splitting any text."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Return consecutive slices, each weighing at most ``target_weight`` excluding its last item."""
    slice_ids = (np.cumsum(weights) - weights) // target_weight
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
