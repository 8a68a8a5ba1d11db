"""Versioned table storage with atomic commits, so readers never see a partial write.

Overwriting a Parquet directory deletes the old files first, so a job that fails mid-write loses the
data. Here Spark always writes to a new directory, and a small version manifest, written last, lists
the directories that make up each table:

    <store>/<table>/write=<random>/part-*.parquet
    <store>/_versions/0000000007.json

Nothing is ever deleted: directories that no version references are ignored. A store supports only
one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.session import run_concurrently
from fundlens.sources.files import Location
from fundlens.sources.tables import empty_table

_WRITE_FOLDER_PREFIX = "write="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VIEWS = "catalog_views"

logger = logging.getLogger(__name__)


@dataclass
class Table:
    """A table's metadata in a version manifest. Only Parquet tables have a ``schema``, as DDL."""

    folders: list[str]
    schema: str | None = None
    partition_by: str | None = None


@dataclass
class Version:
    """A snapshot of a store's tables. Changes are not visible to readers until committed.

    ``notes`` holds small metadata values that must be committed atomically with the tables.
    """

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, Table]
    notes: dict

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's data directories."""
        return self._paths(name, self._table(name).folders)

    def read(self, name: str, schema_if_absent: str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty one given a schema, otherwise raise."""
        if name not in self.tables and schema_if_absent:
            return empty_table(self.spark, schema_if_absent)
        return self._read(name, self._table(name).folders)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema with ``df`` and return the written rows."""
        self.tables[name] = Table(
            self._write(name, df, partition_by), _schema_ddl(df), partition_by
        )
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the appended rows."""
        if name not in self.tables:
            return self.replace(name, df)
        table = self.tables[name]
        new_folders = self._write(name, self._fitting(name, df), table.partition_by)
        table.folders += new_folders
        return self._read(name, new_folders)

    def append_all(self, **tables: DataFrame) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.append, *table) for table in tables.items())
        )

    def merge_newest(
        self, name: str, count: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite a table's last ``count`` directories by applying ``merge_fn`` to their rows."""
        table = self._table(name)
        merged_df = merge_fn(self._read(name, table.folders[-count:]))
        table.folders[-count:] = self._write(name, merged_df, table.partition_by)

    def replace_partition(self, name: str, value: int, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``, clearing it if none match."""
        table = self._table(name)
        partition_col = table.partition_by
        if partition_col is None:
            raise ValueError(f"Table {name!r} is not partitioned")
        new_folders = self._write(
            name,
            self._fitting(name, df).filter(F.col(partition_col) == value),
            partition_col,
        )
        retained_folders = [
            folder
            for folder in table.folders
            if not folder.endswith(f"/{partition_col}={value}")
        ]
        table.folders = retained_folders + new_folders

    def link(self, name: str, parquet_path: str) -> None:
        """Create a table from external Parquet files, which are never copied or modified."""
        schema = _schema_ddl(self.spark.read.parquet(parquet_path))
        self.tables[name] = Table(
            [Location(self.spark, parquet_path).absolute()], schema
        )

    def forget(self, name: str) -> None:
        """Drop a table from this version, if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def new_folder(self, name: str) -> str:
        """Allocate a directory path for files that replace ``name``, such as a report or model."""
        self.tables[name] = Table([_WRITE_FOLDER_PREFIX + uuid4().hex])
        return self.folders(name)[0]

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table {name!r} has been published in {self.path}"
            )
        return self.tables[name]

    def _paths(self, name: str, folders: Sequence[str]) -> list[str]:
        return [
            f"{self.path}/{name}/{folder}" if _is_write_folder(folder) else folder
            for folder in folders
        ]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        if not folders:
            return empty_table(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema)
        if not _is_write_folder(folders[0]):
            return self._read(name, folders[1:]).unionByName(reader.parquet(folders[0]))
        if table.partition_by is None:
            return reader.parquet(*self._paths(name, folders))
        df = reader.option("basePath", f"{self.path}/{name}").parquet(
            *self._paths(name, folders)
        )
        return df.select(*map(column, empty_table(self.spark, table.schema).columns))

    def _fitting(self, name: str, df: DataFrame) -> DataFrame:
        expected_dtypes = empty_table(self.spark, self.tables[name].schema).dtypes
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise ValueError(
                f"Table {name!r} has the columns {expected_dtypes}, not {df.dtypes}"
            )
        return df

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = _WRITE_FOLDER_PREFIX + uuid4().hex
        (path,) = self._paths(name, [folder])
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        entries = Location(self.spark, path).names()
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        ]


class Store:
    """A directory of named tables that are updated together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest_seen = 0

    def current(self) -> Version:
        """Return the latest committed version, which is empty for a new store."""
        # A long-running stream creates many versions, so list them only once.
        version_number = self._latest_seen or self._last_listed()
        while self._version_file(version_number + 1).exists():
            version_number += 1
        self._latest_seen = version_number
        return self.version(version_number)

    def version(self, version_number: int) -> Version:
        """Return the snapshot as of the given version number."""
        if version_number == 0:
            return Version(self.spark, self.path, 0, {}, {})
        manifest = json.loads(self._version_file(version_number).read_text())
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Version(self.spark, self.path, version_number, tables, manifest["notes"])

    @contextmanager
    def update(self) -> Iterator[Version]:
        """Yield a version to modify, and commit it if the block exits without an error."""
        version = self.current()
        yield version
        manifest = {"tables": version.tables, "notes": version.notes}
        staging_file = Location(
            self.spark, f"{self.path}/_versions/{uuid4().hex}.draft"
        )
        staging_file.write_text(json.dumps(manifest, indent=1, default=asdict))
        staging_file.rename_to(self._version_file(version.number + 1))
        for view, name in version.notes.get(_VIEWS, {}).items():
            try:
                self.register(name, view)
            except Exception:
                # The update is already committed; raising could make the caller apply it twice.
                logger.exception(
                    "The view %s is out of date until the next update", view
                )

    def read(self, name: str, schema_if_absent: str | None = None) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.current().read(name, schema_if_absent)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table with ``df``, commit, and return the written rows."""
        with self.update() as version:
            return version.replace(name, df, partition_by)

    def publish_as(self, views: Mapping[str, str]) -> None:
        """Register catalog views, given as ``{table: view}``, that refresh after every commit.

        The mapping is persisted in the store, so later jobs refresh the views automatically.
        """
        with self.update() as version:
            for name, view in views.items():
                self.register(name, view)
                version.notes.setdefault(_VIEWS, {})[view] = name

    def register(self, name: str, view: str) -> None:
        """Expose a table's current snapshot as a catalog view for readers without this library."""
        version = self.current()
        table = version.tables[name]
        fields = version.read(name).schema.fields

        def build_select(folder: str | None) -> str:
            col_exprs = {
                field.name: _quote_identifier(field.name) if folder else "NULL"
                for field in fields
            }
            if folder and table.partition_by:
                partition_hex = unquote(folder.rpartition("=")[2]).encode().hex()
                col_exprs[table.partition_by] = (
                    f"nullif(string(X'{partition_hex}'), '{_NULL_PARTITION}')"
                )
            cast_exprs = (
                f"CAST({col_exprs[field.name]} AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
                for field in fields
            )
            quoted_path = folder and _quote_identifier(
                Location(self.spark, folder).absolute()
            )
            return f"SELECT {', '.join(cast_exprs)} " + (
                f"FROM parquet.{quoted_path}" if quoted_path else "LIMIT 0"
            )

        selects = map(build_select, version.folders(name) or [None])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
        )

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends. Row order is not preserved."""
        with self.update() as version:
            df = version.read(name)
            partition_col = version.tables[name].partition_by
            version.replace(
                name,
                df.hint("rebalance", *([partition_col] if partition_col else [])),
                partition_col,
            )

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes, for a retention policy to expire.

        Call this only while no job is writing, as uncommitted directories would be listed too.
        """
        unused = []
        for name, table in self.current().tables.items():
            in_use = {folder.split("/")[0] for folder in table.folders}
            existing = Location(self.spark, f"{self.path}/{name}").names()
            unused += [
                f"{self.path}/{name}/{folder}"
                for folder in existing
                if folder not in in_use
            ]
        return unused

    def _last_listed(self) -> int:
        names = Location(self.spark, f"{self.path}/_versions").names()
        version_numbers = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        return max(version_numbers, default=0)

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version_number:010d}.json")


def _is_write_folder(folder: str) -> bool:
    return folder.startswith(_WRITE_FOLDER_PREFIX)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
