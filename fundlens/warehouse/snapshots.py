"""The warehouse: the current deal snapshot and its load history."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundlens.schema import CLEAN_DEAL_SCHEMA, LOAD_HISTORY_SCHEMA
from fundlens.session import run_concurrently
from fundlens.sources.store import Store, Version

SNAPSHOT_TABLE = "companies"
HISTORY_TABLE = "load_runs"
# Feed messages already applied to the snapshot. Cleared when the snapshot is replaced.
APPLIED_MESSAGES_TABLE = "applied_messages"
# High-water mark, set only for declared snapshots: the largest id ever stored or seen in a feed.
LAST_ID_KEY = "last_deal_id"


@dataclass(frozen=True)
class Load:
    """A written snapshot, its run id in the load history, and the version that contains it."""

    run_id: int
    rows_loaded: int
    snapshot: DataFrame
    version: Version


def get_max_id(df: DataFrame) -> int:
    """Return the largest ``id``, or 0 if the DataFrame is empty."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _reset_snapshot_state(version: Version) -> None:
    version.forget(APPLIED_MESSAGES_TABLE)
    version.notes.pop(LAST_ID_KEY, None)


class Warehouse(Store):
    """A store with the tables ``companies`` (one row per deal) and ``load_runs``."""

    def snapshot(self) -> DataFrame:
        """Return the current deal snapshot, which is empty before the first load."""
        return self.read(SNAPSHOT_TABLE, CLEAN_DEAL_SCHEMA)

    def history(self) -> DataFrame:
        """Return one row per completed load, with ``id``, ``run_at`` and ``rows_loaded``."""
        return self.read(HISTORY_TABLE, LOAD_HISTORY_SCHEMA)

    def adopt(self, snapshot_df: DataFrame, partition_by: str | None = None) -> None:
        """Import an external snapshot as is, without recording a load in the history."""
        with self.update() as version:
            version.replace(SNAPSHOT_TABLE, snapshot_df, partition_by)
            _reset_snapshot_state(version)

    def adopt_in_place(
        self, snapshot_path: str, history_path: str | None = None
    ) -> None:
        """Register existing Parquet tables without copying them. Their files are never modified."""
        with self.update() as version:
            version.link(SNAPSHOT_TABLE, snapshot_path)
            _reset_snapshot_state(version)
            if history_path:
                version.link(HISTORY_TABLE, history_path)

    @contextmanager
    def loading(
        self,
        deals_df: DataFrame,
        run_at: datetime | None = None,
        partition_by: str | None = None,
    ) -> Iterator[Load]:
        """Stage ``deals_df`` as the next snapshot and yield the load for inspection before commit.

        When the block exits, the load is recorded, and the snapshot and its history row are
        committed atomically. On any error, readers see both tables unchanged.
        """
        with self.update() as version:
            history_df = version.read(HISTORY_TABLE, LOAD_HISTORY_SCHEMA)
            observation = Observation()
            observed_df = deals_df.observe(observation, F.count(F.lit(1)).alias("rows"))
            snapshot_df, last_run_id = run_concurrently(
                self.spark,
                lambda: version.replace(SNAPSHOT_TABLE, observed_df, partition_by),
                lambda: get_max_id(history_df),
            )
            _reset_snapshot_state(version)
            load = Load(last_run_id + 1, observation.get["rows"], snapshot_df, version)
            yield load
            history_entry_df = self.spark.range(1, numPartitions=1).select(
                F.lit(load.run_id).cast("long").alias("id"),
                (F.current_timestamp() if run_at is None else F.lit(run_at)).alias(
                    "run_at"
                ),
                F.lit(load.rows_loaded).cast("long").alias("rows_loaded"),
            )
            version.append(HISTORY_TABLE, history_entry_df)

    def load(
        self,
        deals_df: DataFrame,
        run_at: datetime | None = None,
        partition_by: str | None = None,
    ) -> Load:
        """Overwrite the snapshot's data and schema with ``deals_df``, and record the load."""
        with self.loading(deals_df, run_at, partition_by) as load:
            return load

    def sql(self, query: str) -> DataFrame:
        """Register the current version's tables as temporary views and run a SQL query.

        ``companies`` and ``load_runs`` can be queried even before the first load.
        """
        version = self.current()
        stored_schemas = {
            name: table.schema for name, table in version.tables.items() if table.schema
        }
        schemas = {
            SNAPSHOT_TABLE: CLEAN_DEAL_SCHEMA,
            HISTORY_TABLE: LOAD_HISTORY_SCHEMA,
        } | stored_schemas
        for name, schema in schemas.items():
            version.read(name, schema).createOrReplaceTempView(name)
        return self.spark.sql(query)
