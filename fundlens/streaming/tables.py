"""Merge-on-read tables that each micro-batch updates by appending rows.

Reads merge rows by key. Compaction is tiered: once ``compact_after`` directories accumulate in a
tier, they are merged into one. Each row is therefore rewritten only a logarithmic number of times,
and the directory count stays small.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundlens.operators.joins import null_safe_join
from fundlens.operators.ordering import last_per_group
from fundlens.sources.store import Version

COMPACT_AFTER = 16
MAX_LISTED_KEYS = 1000

_WRITTEN_IN = "_written_in"

Transform = Callable[[DataFrame], DataFrame]


def append_batch(
    version: Version,
    name: str,
    df: DataFrame,
    merge: Transform = lambda df: df.hint("rebalance"),
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Append to a table, compact its newest directories with ``merge`` if due, return new rows."""
    written_df = version.append(name, df)
    batch_count = version.notes[f"{name}_batches"] = (
        version.notes.get(f"{name}_batches", 0) + 1
    )
    num_dirs_to_merge = 1
    while batch_count % compact_after == 0:
        batch_count //= compact_after
        num_dirs_to_merge += compact_after - 1
    if num_dirs_to_merge > 1:
        version.merge_newest(name, num_dirs_to_merge, merge)
    return written_df


def matching(keys_df: DataFrame) -> Transform:
    """Build a filter for rows whose key is in ``keys_df``, a single non-null integer column.

    Small key sets use an IN predicate, so the scan can skip files and row groups. Larger sets use
    a semi join.
    """
    (key_col,) = keys_df.columns
    literals = [str(key) for (key,) in keys_df.head(MAX_LISTED_KEYS + 1)]
    if len(literals) > MAX_LISTED_KEYS:
        return lambda df: df.join(keys_df, key_col, "semi")
    return lambda df: df.filter(
        f"{key_col} IN ({', '.join(literals)})" if literals else "false"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per key by ``order``, which defaults to write order."""

    name: str
    keys: Sequence[str]
    order: Sequence[str] = (_WRITTEN_IN,)
    compact_after: int = COMPACT_AFTER

    def upsert(self, version: Version, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows."""
        versioned_df = df.withColumn(_WRITTEN_IN, F.lit(version.number))
        written_df = append_batch(
            version, self.name, versioned_df, self._compacted, self.compact_after
        )
        return written_df.drop(_WRITTEN_IN)

    def read(
        self, version: Version, row_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key.

        ``row_filter`` runs before deduplication, so it must keep a key's latest row if it keeps any.
        """
        df = row_filter(version.read(self.name))
        if len(version.folders(self.name)) > 1:
            df = last_per_group(df, self.keys, self.order)
        return df.drop(_WRITTEN_IN)

    def with_stored(
        self,
        version: Version,
        batch_df: DataFrame,
        join_keys: Sequence[str],
        time_cols: tuple[str, str],
        margin_micros: int = 0,
    ) -> DataFrame:
        """Union the batch with current rows that match on ``join_keys`` and overlap its time range.

        ``time_cols`` names the start and end timestamp columns. The batch's time range is extended
        by ``margin_micros`` on both sides, and files entirely outside it are skipped.
        """
        if self.name not in version.tables:
            return batch_df
        (start_col, end_col), observation = time_cols, Observation()
        bounds = F.min(F.unix_micros(start_col)).alias("from"), F.max(
            F.unix_micros(end_col)
        ).alias("to")
        # Materialise the batch first: referencing it twice would update the streaming state twice.
        batch_df = version.replace(
            f"{self.name}_last_batch", batch_df.observe(observation, *bounds)
        )

        def pad_bound(bound: str, sign: int) -> Column:
            return F.timestamp_micros(
                F.lit((observation.get[bound] or 0) + sign * margin_micros)
            )

        def filter_overlapping(stored_df: DataFrame) -> DataFrame:
            overlaps = (F.col(end_col) >= pad_bound("from", -1)) & (
                F.col(start_col) <= pad_bound("to", +1)
            )
            return null_safe_join(
                stored_df.filter(overlaps),
                batch_df.select(*join_keys),
                join_keys,
                "semi",
            )

        return batch_df.unionByName(
            self.read(version, filter_overlapping), allowMissingColumns=True
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Deduplicate, then sort by the last key (a time or id) so lookups can skip most files."""
        return last_per_group(df, self.keys, self.order).orderBy(*reversed(self.keys))


@dataclass(frozen=True)
class TotalsTable:
    """A table aggregated by key, using max for the ``maxima`` columns and sum for the rest."""

    name: str
    keys: Sequence[str]
    maxima: Sequence[str] = ()
    compact_after: int = COMPACT_AFTER

    def add(self, version: Version, df: DataFrame) -> None:
        """Add the rows of ``df`` to the running totals for their keys."""
        append_batch(version, self.name, df, self._summed, self.compact_after)

    def read(self, version: Version, schema_if_absent: str | None = None) -> DataFrame:
        """Return one row of totals per key."""
        return self._summed(version.read(self.name, schema_if_absent))

    def _summed(self, df: DataFrame) -> DataFrame:
        aggs = (
            (F.max(name) if name in self.maxima else F.sum(name)).alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*aggs)
