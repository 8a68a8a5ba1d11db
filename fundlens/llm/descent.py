"""Find near-duplicate embeddings by nearest-neighbour descent (Dong, Charikar and Li, WWW 2011).

1. Deduplicate identical vectors into one weighted node.
2. Initialise neighbour lists from runs of consecutive nodes sorted by random-hyperplane hash.
3. In each iteration, compare every node's neighbours and reverse neighbours with each other and
   keep the best candidates in each list. Repeat until the edges converge.
4. A list is *saturated* if every entry is at or above the threshold, and its capacity is then
   doubled. A node that saturates the maximum capacity is compared in tiles with every node of the
   same label and dimension. Tiles count its edges and merge components without emitting pairs.
5. Audit recall by comparing a sample of the unsaturated nodes with all of them, growing the sample
   until it has enough edges for a reliable estimate. If recall is too low, continue with twice as
   many new hyperplanes, and finally fall back to comparing all nodes in tiles.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.cosines import count_links, local_joins, hyperplane_hashes
from fundlens.llm.graphs import smallest_reachable
from fundlens.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    ship_library,
    rebatch_by_key,
)
from fundlens.llm.vectors import select_valid_vectors
from fundlens.operators.components import symmetrise_edges
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import top_per_group
from fundlens.session import parallelism
from fundlens.sources.scratch import (
    eager_shuffle_cleanup,
    materialise,
    materialise_with_count,
    materialise_with_metrics,
    release,
)
from fundlens.sources.tables import empty_table

_CANDIDATE_SCHEMA = "node long, other long, cosine double"
_CANDIDATES_PER_LOCAL_JOIN = 2
# This many linked nodes are enough to detect a 1% loss of edges with 95% probability.
_MIN_AUDIT_LINKED_NODES = 300


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for finding pairs with a cosine similarity of at least ``threshold``.

    Neighbour list capacity starts at ``neighbours`` and doubles up to ``longest_list``. Lists are
    initialised from runs of ``run_length`` nodes in ``orders`` random sort orders; by default the
    number of orders is derived from the threshold and table size. Iteration stops when the fraction
    of new edges is at most ``settled``. The audit starts with about ``audit_size`` nodes, and must
    reach the target ``recall`` within ``attempts`` attempts. Exact comparisons use tiles of
    ``tile_rows`` by ``tile_rows`` nodes.
    """

    threshold: float = 0.93
    neighbours: int = 8
    longest_list: int = 64
    run_length: int = 64
    orders: int | None = None
    settled: float = 0.001
    audit_size: int = 1000
    recall: float = 0.98
    attempts: int = 3
    tile_rows: int = 512

    def orders_for(self, num_nodes: int) -> int:
        """Return ``orders`` if set, else enough for a 99% chance that a threshold pair shares a run."""
        same_side_prob = 1 - math.acos(self.threshold) / math.pi
        same_run_prob = same_side_prob ** (
            1 + math.log2(max(num_nodes / self.run_length, 2))
        )
        required_orders = math.log(0.01) / math.log(
            1 - min(max(same_run_prob, 1e-9), 0.9)
        )
        return self.orders or math.ceil(required_orders)


def cluster_embeddings(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    *,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Vectors are linked if they have the same dimension, the same value in the ``within`` column (if
    given), and a double-precision cosine similarity at or above the threshold. There are no false
    positives. Each connected component is identified by its smallest id, and that vector is kept.
    Recall covers only edges between vectors with unsaturated neighbour lists, because all other
    edges are counted exactly.

    A vector has no edges if it is null, empty or zero, contains a null or non-finite element, or
    has a null in ``within``. Rows with the same id are deduplicated to the first valid vector in
    sort order, and all receive its result. A row with a null id has no edges and no component, and
    is kept. Other columns are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    label = (column(within) if within else F.lit(0)).alias("label")
    valid_vectors = select_valid_vectors(
        embeddings, id_column, vector_column, label
    ).filter("label IS NOT NULL")
    with eager_shuffle_cleanup(spark):
        vectors = materialise(
            top_per_group(valid_vectors, ["vec_id"], ["label", "vector"], 1).select(
                "vec_id", F.xxhash64("label", F.size("vector")).alias("scope"), "vector"
            )
        )
        nodes, num_nodes = materialise_with_count(
            vectors.groupBy("scope", "vector").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("weight")
            )
        )
        node_stats, recall = _run_nn_descent(nodes, num_nodes, config)
        linked_nodes = materialise(
            nodes.join(node_stats, "node", "left")
            .select(
                "scope",
                "vector",
                (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                F.coalesce("component", "node").alias("component"),
            )
            .filter("links > 0")
        )
        stats_by_id = materialise(
            skew_join(
                vectors, linked_nodes, ["scope", "vector"], spread_by=["vec_id"]
            ).select("vec_id", "links", "component")
        )
    release(vectors, nodes, node_stats, linked_nodes)
    component = F.coalesce("component", "vec_id")
    ids = embeddings.select(column(id_column).cast("long").alias("vec_id"))
    return ids.join(stats_by_id, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _run_nn_descent(
    nodes: DataFrame, num_nodes: int, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the ``links`` and ``component`` of each linked node, and the audited recall."""
    neighbour_lists = empty_table(
        nodes.sparkSession, "node: long, other: long, cosine: double"
    )
    num_orders = config.orders_for(num_nodes)
    # A low threshold can require more sort orders than nodes; comparing all pairs is then cheaper.
    for attempt in range(config.attempts if num_nodes >= max(num_orders, 2) else 0):
        seeds = range(num_orders << attempt, num_orders << (attempt + 1))
        candidates = _candidates_from_runs(nodes, num_nodes, seeds, config)
        for iteration in count():
            previous_lists, (neighbour_lists, metrics) = (
                neighbour_lists,
                _update_neighbour_lists(neighbour_lists, candidates, config),
            )
            release(previous_lists)
            if iteration and metrics["new_links"] <= config.settled * metrics["links"]:
                break
            candidates = _candidates_from_neighbours(
                nodes, neighbour_lists, iteration, config
            )
        saturated_nodes = neighbour_lists.filter("crowded").select("node").distinct()
        edges = _unsaturated_edges(nodes, neighbour_lists, saturated_nodes, config)
        recall = _estimate_recall(
            nodes.join(saturated_nodes, "node", "left_anti"), num_nodes, edges, config
        )
        if recall >= config.recall:
            node_stats = _build_threshold_graph(
                nodes, edges, saturated_nodes if metrics["crowded"] else None, config
            )
            release(neighbour_lists, edges)
            return node_stats, recall
        release(edges)
    tile_counts = _compare_in_tiles(nodes.withColumn("probe", F.lit(True)), config)
    components = smallest_reachable(tile_counts.select("node", "root"))
    node_stats = _aggregate_degrees(tile_counts, components)
    release(neighbour_lists, tile_counts, components)
    return node_stats, 1.0


def _candidates_from_runs(
    nodes: DataFrame, num_nodes: int, seeds: range, config: NNDescentConfig
) -> DataFrame:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return hyperplane_hashes(seeds, vectors)

    def generate_candidates(batches: Batches) -> Batches:
        for batch, run_offsets in rebatch_by_key(batches, "hub"):
            yield from local_joins(
                config.threshold, _CANDIDATES_PER_LOCAL_JOIN, batch, run_offsets
            )

    hashes = F.posexplode(F.arrow_udf(hash_vectors, "array<long>")("vector")).alias(
        "order", "code"
    )
    # Range partitioning on these keys stays balanced regardless of cluster density.
    sort_keys = ["scope", "order", "code", F.xxhash64("node", "order")]
    num_partitions = min(
        parallelism(nodes.sparkSession), 1 + num_nodes * len(seeds) // 10_000
    )
    run_id = F.floor(F.monotonically_increasing_id() / config.run_length)
    run_members = (
        nodes.select("scope", "node", "vector", hashes)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.xxhash64("scope", "order", run_id).alias("hub"), "node", "vector")
    )
    return map_batches(
        run_members.withColumn("fresh", F.lit(True)),
        generate_candidates,
        _CANDIDATE_SCHEMA,
    )


def _candidates_from_neighbours(
    nodes: DataFrame, neighbour_lists: DataFrame, seed: int, config: NNDescentConfig
) -> DataFrame:
    """Generate candidates by local join, sampling reverse neighbours to bound each hub's size."""
    sample_order = [F.desc("fresh"), F.xxhash64("node", "other", F.lit(seed))]
    sampled_pairs = top_per_group(
        neighbour_lists.filter("NOT crowded"),
        ["other"],
        sample_order,
        config.neighbours,
    )
    hub_members = (
        symmetrise_edges(
            sampled_pairs.select(F.col("node").alias("one"), "other", "fresh"),
            "one",
            "other",
        )
        .repartition("node")
        .groupBy("node", F.col("neighbour").alias("hub"))
        .agg(F.bool_or("fresh").alias("fresh"))
        .join(nodes.select("node", "vector"), "node")
    )
    generate_candidates = partial(
        local_joins, config.threshold, _CANDIDATES_PER_LOCAL_JOIN
    )
    return map_groups(hub_members, "hub", generate_candidates, _CANDIDATE_SCHEMA)


def _update_neighbour_lists(
    neighbour_lists: DataFrame, candidates: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, dict]:
    existing_pairs = neighbour_lists.select(
        "node", "other", "cosine", F.lit(False).alias("fresh")
    )
    is_edge = F.col("cosine") >= config.threshold
    node_window = Window.partitionBy("node")
    degree = F.count_if(is_edge).over(node_window)
    doublings = F.ceil(F.log2(F.greatest((degree + 1) / config.neighbours, F.lit(1.0))))
    capacity = F.least(
        config.neighbours * F.pow(2.0, doublings), F.lit(config.longest_list)
    )
    within_capacity = (
        F.row_number().over(node_window.orderBy(F.desc("cosine"), "other")) <= capacity
    )
    is_unsaturated_edge = is_edge & ~F.col("crowded")
    return materialise_with_metrics(
        existing_pairs.union(candidates.withColumn("fresh", F.lit(True)))
        .repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh"))
        .withColumns(
            {"fits": within_capacity, "crowded": degree >= config.longest_list}
        )
        .filter("fits"),
        links=F.count_if(is_unsaturated_edge),
        new_links=F.count_if(is_unsaturated_edge & F.col("fresh")),
        crowded=F.count_if("crowded"),
    )


def _unsaturated_edges(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    saturated_nodes: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Return symmetrised edges between unsaturated nodes. ``links`` is the neighbour's weight."""
    pairs = neighbour_lists.filter(
        (F.col("cosine") >= config.threshold) & ~F.col("crowded")
    )
    pairs = pairs.join(saturated_nodes.toDF("other"), "other", "left_anti").select(
        "node", "other"
    )
    edges = symmetrise_edges(pairs.toDF("one", "other"), "one", "other").distinct()
    weights = nodes.select(
        F.col("node").alias("neighbour"), F.col("weight").alias("links")
    )
    return materialise(edges.join(weights, "neighbour"))


def _build_threshold_graph(
    nodes: DataFrame,
    edges: DataFrame,
    saturated_nodes: DataFrame | None,
    config: NNDescentConfig,
) -> DataFrame:
    tile_counts = empty_table(nodes.sparkSession, "node: long, links: long, root: long")
    if saturated_nodes is not None:
        flagged_nodes = nodes.join(
            saturated_nodes.withColumn("probe", F.lit(True)), "node", "left"
        )
        tile_counts = _compare_in_tiles(flagged_nodes.fillna({"probe": False}), config)
    combined_edges = edges.select("node", "neighbour").union(
        tile_counts.select("node", "root")
    )
    components = smallest_reachable(combined_edges)
    partial_degrees = edges.select("node", "links").union(
        tile_counts.select("node", "links")
    )
    node_stats = _aggregate_degrees(partial_degrees, components)
    release(tile_counts, components)
    return node_stats


def _aggregate_degrees(partial_degrees: DataFrame, components: DataFrame) -> DataFrame:
    degrees = partial_degrees.groupBy("node").agg(F.sum("links").alias("links"))
    return materialise(degrees.join(components, "node"))


def _compare_in_tiles(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Run ``count_links`` for each ``probe`` node against all nodes in its ``scope``."""
    nodes = materialise(nodes)
    grids = materialise(
        nodes.groupBy("scope")
        .agg(
            F.ceil(F.count_if("probe") / config.tile_rows).alias("height"),
            F.ceil(F.count("*") / config.tile_rows).alias("width"),
        )
        .filter("height > 0")
    )
    is_query = F.col("asks")
    height = F.col("height")
    width = F.col("width")
    block = F.pmod(F.xxhash64("node"), F.when(is_query, height).otherwise(width))
    opposite_blocks = F.sequence(
        F.lit(0), F.when(is_query, width).otherwise(height) - 1
    )
    tile_id = F.when(is_query, F.xxhash64("scope", block, "met")).otherwise(
        F.xxhash64("scope", "met", block)
    )
    tiled_nodes = (
        skew_join(nodes, grids, ["scope"], spread_by=["node"])
        .withColumn("asks", F.explode(F.array_distinct(F.array("probe", F.lit(False)))))
        .withColumn("met", F.explode(opposite_blocks))
        .select(tile_id.alias("tile"), "node", "weight", "asks", "probe", "vector")
    )
    count_edges = partial(count_links, config.threshold)
    tile_counts = materialise(
        map_groups(tiled_nodes, "tile", count_edges, "node long, links long, root long")
    )
    release(nodes, grids)
    return tile_counts


def _estimate_recall(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, config: NNDescentConfig
) -> float:
    """Estimate the recall of ``edges`` on a sample, as the lower of the micro and macro averages.

    A sample with few edges is unreliable, so it grows until it has enough or covers all ``nodes``.
    """
    sample_bucket = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(num_nodes))
    totals = Counter()
    start = 0
    end = max(config.audit_size, 1)
    while start < num_nodes and totals["linked"] < _MIN_AUDIT_LINKED_NODES:
        totals.update(
            _count_sample_edges(
                nodes, sample_bucket.between(start, end - 1), edges, config
            )
        )
        start = end
        end = end * (1 + math.ceil(_MIN_AUDIT_LINKED_NODES / max(totals["linked"], 1)))
    if not totals["linked"]:
        # Every pair has been compared by now, so no edge can be missing.
        return 1.0
    return min(totals["hits"] / totals["truth"], totals["shares"] / totals["linked"])


def _count_sample_edges(
    nodes: DataFrame, is_sampled: Column, edges: DataFrame, config: NNDescentConfig
) -> dict:
    """Count ground-truth and retrieved edges for sampled nodes with at least one true edge."""
    tile_counts = _compare_in_tiles(nodes.withColumn("probe", is_sampled), config)
    sum_exprs = [F.sum(name).alias(name) for name in ("truth", "hits")]
    totals = (
        tile_counts.selectExpr("node", "links AS truth", "0 AS hits")
        .union(edges.selectExpr("node", "0", "links"))
        .filter(is_sampled)
        .groupBy("node")
        .agg(*sum_exprs)
        .filter("truth > 0")
        .agg(
            F.count("*").alias("linked"),
            F.expr("sum(hits / truth)").alias("shares"),
            *sum_exprs,
        )
        .fillna(0)
        .first()
    )
    release(tile_counts)
    return totals.asDict()
