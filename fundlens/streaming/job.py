"""Shared streaming infrastructure: query startup, exactly-once batch commits and backfills."""

from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.session import parallelism, partitions_for_size, temporary_settings
from fundlens.sources.files import Location
from fundlens.sources.store import Store, Version
from fundlens.sources.tables import spread

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_BYTES_PER_TASK = 64 * 1024 * 1024
_LAST_BATCH = "last_batch"


class StreamingJob(ABC):
    """Base class for a streaming query that maintains the tables in the store at ``output``.

    Each micro-batch updates all tables atomically and exactly once. A job restarted with the same
    ``output`` resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.store = Store(spark, output)

    def open(self, version: Version) -> None:
        """Write the job's initial tables, if any. Called only on the first start."""

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``apply``. Returns it unchanged by default."""
        return stream_df

    @abstractmethod
    def apply(self, version: Version, batch_df: DataFrame) -> None:
        """Apply one micro-batch of ``updates`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, *, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` is fixed on the first start and defaults to the session's shuffle
        partition count.
        """
        if self.store.current().number == 0:
            with self.store.update() as version:
                self.open(version)
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
        )
        settings = dict(STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, *, state_partitions: int | None = None
    ) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self.start(
            stream_df, state_partitions=state_partitions, availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the batch together with its id, so a replay after a crash is idempotent."""
        if batch_id <= self.store.current().notes.get(_LAST_BATCH, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.update() as version:
            self.apply(version, batch_df)
            version.notes[_LAST_BATCH] = batch_id


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the given schema.

    Batches are capped at ``files_per_batch`` files if set, or otherwise at a byte limit
    proportional to the session's parallelism.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox_path)
    batch_bytes = _BATCH_BYTES_PER_TASK * parallelism(spark)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(inbox_path)


def backfill(
    job: StreamingJob, log_df: DataFrame, schema: str, arrival: Column
) -> DataFrame:
    """Backfill a job from a stored log and return its result.

    The log is split at the approximate median of ``arrival``, a non-null numeric column, and
    written to the job's inbox one half at a time. The job stops after the first half and resumes
    from its checkpoint for the second, as it does between scheduled runs. Files added to the inbox
    later continue the same stream.

    The split point is persisted and each half becomes visible only once fully written, so a failed
    or completed backfill can safely be rerun on the same output.
    """
    spark = job.spark
    inbox_path = f"{job.output}/inbox"
    staging = Store(spark, f"{job.output}/_backfill")
    if staging.current().number == 0:
        with staging.update() as version:
            version.notes["halfway"] = log_df.agg(
                F.percentile_approx(arrival, 0.5, 100)
            ).first()[0]
    split_point = staging.current().notes["halfway"]
    for name, predicate in (
        ("first", arrival <= split_point),
        ("second", arrival > split_point),
    ):
        target = Location(spark, f"{inbox_path}/{name}-half")
        temp_path = f"{staging.path}/{uuid4().hex}"
        if not target.exists():
            spread(log_df.filter(predicate)).write.parquet(temp_path)
            Location(spark, temp_path).rename_to(target)
        job.catch_up(
            read_inbox(spark, inbox_path, schema),
            state_partitions=partitions_for_size(log_df),
        )
    return job.result()
