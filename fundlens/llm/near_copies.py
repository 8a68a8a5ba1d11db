"""Near-duplicate document clustering with b-bit MinHash, verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. LSH banding assigns candidates to buckets. Buckets with the same smallest member are merged into
   a *neighbourhood*, so a shingle set is shuffled once per neighbourhood instead of once per band.
3. Each task filters candidates by signature and verifies the rest exactly. It emits only the edges
   needed to connect each cluster; candidate pairs are never materialised as rows.
4. A large neighbourhood is first clustered block by block, at linear cost. Members outside its
   largest component are then compared with all others in tiles, so no edge is missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column, most_frequent
from fundlens.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    arrow_to_matrix,
    ranges,
    to_list_array,
    matrix_to_arrow,
)
from fundlens.llm.graphs import smallest_reachable
from fundlens.llm.signatures import MinHash
from fundlens.llm.tasks import (
    Batches,
    map_groups,
    make_text_udf,
    utf8_bytes,
    row_struct,
)
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import top_per_group
from fundlens.sources.scratch import (
    eager_shuffle_cleanup,
    materialise,
    materialise_with_count,
    release,
)

BLOCK_DOCUMENTS = 256

# Long documents occupy several slots, which bounds a block's size in bytes as well as in rows.
_SHINGLES_PER_SLOT = 2048
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, bands: array<long>, signature: array<long>>"


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in a connected component of near-duplicates, and that
    document is kept. Null, empty or blank texts have no shingles and remain singletons. Texts are
    never truncated. Rows that share an id are versions of one document: they are compared
    separately and get the same component. Rows with a null id are not compared, have a null
    component and are kept. Other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(
        column(id_column).cast("long").alias("node"),
        utf8_bytes(text_column).alias("text"),
    )
    sketch_udf = make_text_udf(spark, partial(_sketch_texts, minhash), _SKETCH_SCHEMA)
    with eager_shuffle_cleanup(spark):
        sketched = texts.select("node", sketch_udf("text").alias("sketch")).select(
            "node", "sketch.*"
        )
        sketches = materialise(sketched)
        components = _find_components(texts, sketches, minhash, block_documents)
        component_id = F.coalesce("component", "node")
        clusters = materialise(
            sketches.join(components, "node", "left").select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("node")).alias("kept"),
            )
        )
    release(sketches, components)
    return clusters


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are deduplicated, keeping the one with the longest text.
    """
    clusters = cluster_near_duplicates(
        documents, minhash, id_column=id_column, text_column=text_column
    )
    duplicate_ids, duplicate_id_count = materialise_with_count(
        clusters.filter("doc_id IS NOT NULL AND kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    excluded_ids = materialise(
        clusters.filter("NOT kept").select("doc_id").union(duplicate_ids.drop("count"))
    )
    rows = documents.select(
        column(id_column).cast("long").alias("doc_id"), row_struct(documents)
    )
    deduplicated = rows.join(
        excluded_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).select("row")
    if duplicate_id_count:
        text = F.col("row")[text_column]
        versions = rows.join(duplicate_ids, "doc_id", "left_semi")
        longest_versions = top_per_group(
            versions, ["doc_id"], [F.length(text).desc(), text], 1
        )
        deduplicated = deduplicated.union(longest_versions.select("row"))
    release(clusters)
    return deduplicated.select("row.*")


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    unique_sketches = materialise(
        top_per_group(valid_sketches, ["digest"], ["node"], 1).drop("rank")
    )
    canonical_ids = unique_sketches.select("digest", F.col("node").alias("first"))
    exact_matches = skew_join(
        valid_sketches.select("node", "digest"),
        canonical_ids,
        ["digest"],
        spread_by=["node"],
    )

    members = _build_neighbourhoods(unique_sketches)
    shingle_sets = _with_shingles(members, texts, unique_sketches, minhash)
    large_neighbourhoods, large_count = materialise_with_count(
        members.groupBy("leader")
        .agg(F.ceil(F.sum("places") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = skew_join(
        members, large_neighbourhoods, ["leader"], spread_by=["node"], how="left"
    )
    edges = _compute_edges(
        _assign_block_tiles(with_block_counts), shingle_sets, minhash
    )
    components = smallest_reachable(edges.union(exact_matches.select("node", "first")))
    if large_count:
        initial_components = components
        assignments = _assign_block_pair_tiles(
            with_block_counts.filter("blocks IS NOT NULL"),
            initial_components,
            block_size,
        )
        cross_block_edges = _compute_edges(assignments, shingle_sets, minhash)
        components = smallest_reachable(cross_block_edges.union(initial_components))
        release(initial_components, assignments, cross_block_edges)
    release(unique_sketches, members, shingle_sets, large_neighbourhoods, edges)
    return components


def _build_neighbourhoods(unique_sketches: DataFrame) -> DataFrame:
    """Return each ``node``, the ``leader`` of each bucket it shares, and its slot count ``places``."""
    slot_count = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    bucket_entries = unique_sketches.select(
        "node", slot_count, F.explode("bands").alias("bucket")
    )
    shared_buckets = materialise(
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    joined = skew_join(bucket_entries, shared_buckets, ["bucket"], spread_by=["node"])
    members = materialise(
        joined.groupBy("leader", "node").agg(F.max("places").alias("places"))
    )
    release(shared_buckets)
    return members


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate sketches with their shingle sets, recomputed to avoid storing every set."""
    shingle_udf = make_text_udf(
        texts.sparkSession,
        partial(_shingle_texts, minhash),
        "struct<digest: binary, shingles: array<long>>",
    )
    candidate_ids = candidates.select("node").hint("shuffle_hash")
    return materialise(
        texts.join(candidate_ids, "node", "left_semi")
        .select("node", F.inline(F.array(shingle_udf("text"))))
        .transform(top_per_group, ["node", "digest"], ["node"], 1)
        .join(sketches, ["node", "digest"])
        .select("node", "bands", "signature", "shingles")
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), num_buckets)


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per neighbourhood block, replicating the leader to connect the blocks."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    leader_blocks = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    )
    return members.withColumn(
        "block", F.explode(leader_blocks.otherwise(F.array(_hash_bucket(num_blocks))))
    ).select(
        F.xxhash64("leader", "block").alias("tile"),
        "node",
        F.col("node").alias("component"),
        F.lit(True).alias("asks"),
        F.lit(True).alias("answers"),
    )


def _assign_block_pair_tiles(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Assign one tile per block pair, unless both are in the neighbourhood's largest component."""
    with_components = materialise(
        members.join(components, "node", "left").select(
            "leader",
            "node",
            "places",
            F.coalesce("component", "node").alias("component"),
        )
    )
    slot_count = F.col("places")
    is_outside_main = F.col("component") != F.col("main")
    block_counts = materialise(
        with_components.groupBy("leader", "component")
        .agg(F.sum(slot_count).alias("places"))
        .groupBy("leader")
        .agg(
            most_frequent(F.col("component"), slot_count).alias("main"),
            F.ceil(F.max(slot_count) / block_size).alias("inner"),
            F.ceil((F.sum(slot_count) - F.max(slot_count)) / block_size).alias("outer"),
        )
        .filter("outer > 0")
    )
    num_inner, num_outer, own_block, other_block = map(
        F.col, ("inner", "outer", "own", "other")
    )
    num_paired_blocks = F.when(is_outside_main, num_outer + num_inner).otherwise(
        num_outer
    )
    assignments = materialise(
        skew_join(with_components, block_counts, ["leader"], spread_by=["node"])
        .withColumn(
            "own",
            F.when(is_outside_main, _hash_bucket(num_outer)).otherwise(
                num_outer + _hash_bucket(num_inner)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            F.xxhash64(
                "leader",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            "node",
            "component",
            (own_block <= other_block).alias("asks"),
            (own_block >= other_block).alias("answers"),
        )
    )
    release(with_components, block_counts)
    return assignments


def _compute_edges(
    assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Materialise the edges, as contracting them in the same task needs a second Python worker."""
    tile_rows = assignments.join(shingle_sets, "node").drop("node")
    find_edges = partial(_find_tile_edges, minhash)
    return materialise(
        map_groups(tile_rows, "tile", find_edges, "one long, other long")
    )


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    shingle_sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


def _sketch_texts(minhash: MinHash, texts: list[bytes]) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    min_hashes = minhash.minima(shingles, offsets)
    fields = {
        "n_shingles": np.diff(offsets),
        "digest": _hash_shingle_sets(shingles, offsets),
        "bands": matrix_to_arrow(minhash.band_keys(min_hashes)),
        "signature": matrix_to_arrow(minhash.packed(min_hashes)),
    }
    return pa.record_batch(fields).to_struct_array()


def _shingle_texts(minhash: MinHash, texts: list[bytes]) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    shingle_sets = to_list_array(shingles.view(np.int64), offsets)
    return pa.StructArray.from_arrays(
        [_hash_shingle_sets(shingles, offsets), shingle_sets], ["digest", "shingles"]
    )


def _find_tile_edges(
    minhash: MinHash, batch: pa.RecordBatch, tiles: np.ndarray
) -> Batches:
    old_labels = batch["component"].to_numpy()
    new_labels = old_labels.copy()
    bands = arrow_to_matrix(batch["bands"])
    signatures = arrow_to_matrix(batch["signature"])
    is_query, is_target = (
        batch[role].to_numpy(zero_copy_only=False) for role in ("asks", "answers")
    )
    shingles, offsets = from_list_array(batch["shingles"])
    for start, end in pairwise(tiles.tolist()):
        shingle_sets = _ShingleSets(
            shingles[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        tile_labels = new_labels[start:end]
        is_pending = is_target[start:end].copy()
        for row in start + np.flatnonzero(is_query[start:end]):
            is_pending[row - start] = False
            candidates = start + np.flatnonzero(
                is_pending & (tile_labels != new_labels[row])
            )
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            if len(candidates):
                estimates = minhash.estimate(signatures[row], signatures[candidates])
                candidates = candidates[estimates >= minhash.least_estimate]
            if len(candidates):
                overlaps = shingle_sets.overlaps(row - start, candidates - start)
                to_merge = np.append(
                    new_labels[candidates[minhash.reaches_threshold(*overlaps)]],
                    new_labels[row],
                )
                tile_labels[np.isin(tile_labels, to_merge)] = to_merge.min()
    changed = old_labels != new_labels
    yield pa.record_batch({"one": old_labels[changed], "other": new_labels[changed]})


class _ShingleSets:
    """A tile's shingle sets, lazily dictionary-encoded so intersections can use a lookup table."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._shingles = shingles
        self._bounds = offsets
        self._marked = None

    def overlaps(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the query set with each candidate set."""
        if self._marked is None:
            unique_shingles, self._shingles = np.unique(
                self._shingles, return_inverse=True
            )
            self._marked = np.zeros(len(unique_shingles), bool)
        query_shingles = self._shingles[self._bounds[query] : self._bounds[query + 1]]
        starts = self._bounds[candidates]
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        self._marked[query_shingles] = True
        hits = self._marked[self._shingles[ranges(starts, sizes)]]
        self._marked[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            hits, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(query_shingles) + sizes - intersection_sizes
