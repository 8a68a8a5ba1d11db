"""Null-safe joins that distribute skewed keys across many tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.skew import find_hot_keys
from fundlens.session import cached, fits_broadcast, parallelism, partitions_for_size
from fundlens.sources.scratch import materialise_with_count

TILE_ROWS = 1000

_SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on named columns using null-safe equality."""
    renames = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = dfs[0]
    for df in dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``null_safe_join`` of possibly skewed ``facts`` with an unskewed ``lookup``.

    A lookup within the session's broadcast threshold needs no shuffle or salting. Otherwise, fact
    rows with a hot key are salted with a hash of the ``spread_by`` columns, which should
    distinguish them, and only the lookup rows for those keys are replicated. Milder skew is left
    to adaptive query execution (AQE).

    When chaining joins, pass the materialised input as ``keys_from``. Hot keys are then detected
    on that input, which avoids recomputing the earlier joins.
    """
    key_source = facts if keys_from is None else keys_from
    num_salts = None if fits_broadcast(lookup) else _salt_bucket_count(key_source, on)
    if num_salts is None:
        return null_safe_join(facts, lookup, on, how)
    salted = facts.withColumn(_SALT, _hash_salt(num_salts, spread_by))
    replicated = lookup.withColumn(_SALT, _explode_salts(num_salts))
    return null_safe_join(salted, replicated, [*on, _SALT], how).drop(_SALT)


@contextmanager
def repeated_join(
    facts: DataFrame, key: str, *, spread_by: Sequence[str]
) -> Iterator[Callable[..., DataFrame]]:
    """Prepare an inner ``skew_join`` on a non-null key, for use with a new lookup per iteration.

    The materialised ``facts`` are salted, partitioned, sorted and cached once, so each iteration
    shuffles only its lookup. Yields a function that takes a lookup and returns the joined rows.
    If the lookup's row count is known to be small, set ``few`` to broadcast it instead.
    """
    num_salts = _salt_bucket_count(facts, [key])
    num_partitions = partitions_for_size(facts)
    on = [key] if num_salts is None else [key, _SALT]
    salted = (
        facts
        if num_salts is None
        else facts.withColumn(_SALT, _hash_salt(num_salts, spread_by))
    )
    with cached(
        salted.repartition(num_partitions, *on).sortWithinPartitions(*on)
    ) as cached_facts:

        def join(lookup: DataFrame, few: bool = False) -> DataFrame:
            replicated = (
                lookup
                if num_salts is None
                else lookup.withColumn(_SALT, _explode_salts(num_salts))
            )
            if few:
                return cached_facts.join(F.broadcast(replicated), on).drop(_SALT)
            return cached_facts.join(
                replicated.repartition(num_partitions, *on).hint("merge"), on
            ).drop(_SALT)

        yield join


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on *both* sides.

    A skewed key's matches are split into a grid of tiles of about ``tile_rows`` by ``tile_rows``.
    Each tile has its own join key, so no task holds an entire side. Rows should be distinct.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(left.schema[name].dataType) for name in on)
    ).alias("_key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("_left")).union(
        right.select(key_hash, F.lit(False))
    )

    def count_tiles(on_side: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(on_side) / tile_rows), F.lit(1))

    grids, large_key_count = materialise_with_count(
        tagged_keys.groupBy("_key")
        .agg(
            count_tiles(F.col("_left")).alias("_height"),
            count_tiles(~F.col("_left")).alias("_width"),
        )
        .filter(F.col("_height") * F.col("_width") > 1)
    )
    if large_key_count == 0:
        return null_safe_join(left, right, on)
    tile_keys = [*on, "_row", "_column"]
    grid_size = {
        "_row": F.coalesce("_height", F.lit(1)),
        "_column": F.coalesce("_width", F.lit(1)),
    }

    def assign_tiles(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        # A fixed partition count stops AQE, which sees only the small input, from coalescing the
        # tiles back together.
        return (
            skew_join(
                df.select("*", key_hash),
                grids,
                ["_key"],
                spread_by=df.columns,
                how="left",
            )
            .withColumn(salted_axis, _hash_salt(grid_size[salted_axis], df.columns))
            .withColumn(replicated_axis, _explode_salts(grid_size[replicated_axis]))
            .select(
                F.struct(*tile_keys).alias("_tile"),
                *(c for c in df.columns if c not in on),
            )
            .repartition(parallelism(df.sparkSession), "_tile")
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), "_tile"
    )
    return joined.withColumns({name: F.col("_tile")[name] for name in on}).drop("_tile")


def _salt_bucket_count(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if no salting is needed."""
    hot_keys = {} if fits_broadcast(facts) else find_hot_keys(facts, on)
    if not hot_keys:
        return None
    key_hash = F.xxhash64(*(F.col(key).cast(facts.schema[key].dataType) for key in on))
    num_salts_by_hash = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(*hot_keys), num_salts_by_hash[key_hash]).otherwise(1)


def _hash_salt(num_salts: Column, spread_by: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*spread_by), num_salts.cast("long"))


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts.cast("long") - 1))
