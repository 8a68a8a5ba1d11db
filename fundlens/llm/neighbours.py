"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates and dense clusters
are distributed evenly. Each shard builds a forest over all its rows and calibrates, against brute
force, how many leaves a search must visit to reach the target recall. Queries are sent to every
shard in blocks. Leaf candidates are reranked exactly, and only each shard's top k are merged.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrays import arrow_to_matrix
from fundlens.llm.forest import Forest
from fundlens.llm.tasks import Batches, map_batches, rebatch_by_key
from fundlens.llm.vectors import select_valid_vectors
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import top_per_group
from fundlens.session import parallelism
from fundlens.sources.scratch import materialise, materialise_with_metrics, release

VALUES_PER_SHARD = 4_000_000
QUERIES_PER_BLOCK = 4096

# Small tables are still split into this many shards, unless shards would fall below the row minimum.
_FEW_SHARDS = 6
_MIN_SHARD_ROWS = 1500
_INDEX_SCHEMA = (
    "dimensions int, shard long, shards long, visits int, recall double, forest binary"
)


def build_index(
    embeddings: DataFrame,
    *,
    neighbours: int = 10,
    recall: float = 0.98,
    trees: int = 16,
    leaf_size: int = 48,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_numbers: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Build an index as a DataFrame with one row per shard, which can be saved like any table.

    A shard holds about ``shard_numbers`` vector components. Its ``visits`` are tuned to reach the
    target ``recall`` of the true nearest ``neighbours``; the ``recall`` column is the measured value.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or contain a null
    or non-finite component. Identical rows are deduplicated. Vectors of different dimensions are
    indexed separately. Other columns are ignored, and empty input returns an empty index.
    """
    vectors = _with_dimensions(embeddings, id_column, vector_column)
    row_count = F.count("*")
    required_shards = F.ceil(
        row_count * F.greatest("dimensions", F.lit(64)) / shard_numbers
    )
    min_shards = F.least(F.floor(row_count / _MIN_SHARD_ROWS), F.lit(_FEW_SHARDS))
    shard_counts, metrics = materialise_with_metrics(
        vectors.groupBy("dimensions").agg(
            F.greatest(required_shards, min_shards).alias("shards")
        ),
        shards=F.sum("shards"),
    )
    sharded = (
        skew_join(vectors, shard_counts, ["dimensions"], spread_by=["vec_id"])
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
        .transform(_repartition_round_robin, F.col("shard"), metrics["shards"])
        .sortWithinPartitions("key", "vec_id", "vector")
    )
    build_shards = partial(_build_shards, trees, leaf_size, neighbours, recall)
    index = materialise(map_batches(sharded, build_shards, _INDEX_SCHEMA))
    release(vectors, shard_counts)
    return index


def search_index(
    index: DataFrame,
    queries: DataFrame,
    neighbours: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision distances, and ties are broken by the smaller id. A query
    never matches its own id, and matches all other vectors of its dimension if there are too few.
    If a query or indexed id has several vectors, the minimum distance is used. Queries are
    validated as in ``build_index``, and invalid ones produce no rows.
    """
    valid_queries = _with_dimensions(queries, id_column, vector_column)
    grid_sizes, metrics = materialise_with_metrics(
        valid_queries.groupBy("dimensions")
        .agg(F.ceil(F.count("*") / block_queries).alias("blocks"))
        .join(index.select("dimensions", "shards").distinct(), "dimensions"),
        tiles=F.sum(F.col("blocks") * F.col("shards")),
    )
    replicated_queries = (
        skew_join(valid_queries, grid_sizes, ["dimensions"], spread_by=["vec_id"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("shard", _explode_range("shards"))
    )
    replicated_shards = index.join(grid_sizes.drop("shards"), "dimensions").withColumn(
        "block", _explode_range("blocks")
    )
    tiles = replicated_queries.unionByName(replicated_shards, allowMissingColumns=True)
    tile_id = F.col("block") * F.col("shards") + F.col("shard")
    candidates = map_batches(
        _repartition_round_robin(tiles, tile_id, metrics["tiles"]).sortWithinPartitions(
            "key", "vec_id"
        ),
        partial(_search_tiles, neighbours),
        "query_id long, vec_id long, score double",
    )
    min_distances = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_per_group(min_distances, ["query_id"], ["score", "vec_id"], neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_dimensions(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    unique_vectors = select_valid_vectors(
        embeddings, id_column, vector_column
    ).distinct()
    return materialise(unique_vectors.withColumn("dimensions", F.size("vector")))


def _repartition_round_robin(
    rows: DataFrame, number: Column, count: int | None
) -> DataFrame:
    """Distribute ``count`` numbered work units round-robin, as hashing few keys causes skew."""
    num_partitions = min(count or 1, 8 * parallelism(rows.sparkSession))
    keyed = rows.withColumn("key", F.xxhash64("dimensions", number))
    return keyed.repartitionById(num_partitions, (number % num_partitions).cast("int"))


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _units(batches: Batches) -> Batches:
    for batch, offsets in rebatch_by_key(batches, "key"):
        for start, end in pairwise(offsets.tolist()):
            yield batch[start:end]


def _build_shards(
    trees: int, leaf_size: int, neighbours: int, recall: float, batches: Batches
) -> Batches:
    for shard in _units(batches):
        forest = Forest.grow(
            shard["vec_id"].to_numpy(),
            arrow_to_matrix(shard["vector"]),
            trees,
            leaf_size,
        )
        visits, measured_recall = forest.calibrate(neighbours, recall)
        metadata = {name: shard[name][:1] for name in ("dimensions", "shard", "shards")}
        calibration = {
            "visits": pa.array([visits], pa.int32()),
            "recall": [measured_recall],
        }
        yield pa.record_batch(
            {**metadata, **calibration, "forest": [forest.to_bytes()]}
        )


def _search_tiles(neighbours: int, batches: Batches) -> Batches:
    """Search each tile, whose first row is the index shard and whose other rows are queries."""
    for tile in _units(batches):
        forest = Forest.from_bytes(tile["forest"][0].as_py())
        visits = tile["visits"][0].as_py()
        query_ids = tile["vec_id"][1:].to_numpy()
        vectors = arrow_to_matrix(tile["vector"][1:])
        search = partial(forest.search, count=neighbours, visits=visits)
        ids, scores = zip(
            *map(search, query_ids, vectors.astype(np.float64)), strict=True
        )
        results = {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
        yield pa.record_batch(
            {"query_id": np.repeat(query_ids, list(map(len, ids))), **results}
        )
