"""Detect communities of investors that frequently co-invest.

This is a parallel version of the Louvain method (Blondel et al., 2008). In each iteration a random
half of the nodes move to the neighbouring community with the highest modularity gain; moving all
nodes at once would make neighbours oscillate indefinitely. Modularity discounts edges explained by
an investor's activity alone, which stops the largest funds from merging everyone into a single
community. Communities are then collapsed into nodes to merge fragments. Both phases repeat while
modularity improves.

Large events (``crowds``) are counted in full without being expanded into pairs: each adds to a
node's weight to a community the number of that community's other members in the event.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import most_frequent
from fundlens.functions.draws import KeyedRandom
from fundlens.network.graph import CoInvestmentGraph, compute_node_signatures
from fundlens.operators.joins import repeated_join, skew_join, tiled_join
from fundlens.operators.ordering import top_per_group
from fundlens.sources.scratch import materialise, materialise_with_metrics, release
from fundlens.sources.store import Store

_NODE_COLUMNS = ["node", "strength", "lot"]


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy, whose nodes are investors or communities.

    ``crowds`` holds the number of investors (``members``) each node has in each large event.
    """

    nodes: DataFrame
    links: DataFrame
    crowds: DataFrame | None

    def merged(self, members: DataFrame) -> "_Level":
        """Collapse each community in ``members`` into a node; internal edges become self-loops."""
        strengths = (
            self.nodes.join(members, "node").groupBy("community").sum("strength")
        )
        nodes = strengths.toDF("node", "strength").join(
            self.nodes.drop("strength"), "node"
        )
        grouped = _with_communities(self.links, members).groupBy(
            "community", "other_community"
        )
        edges = grouped.sum("weight").toDF(*self.links.columns)
        large_events = None
        if self.crowds:
            large_events = materialise(
                _count_members_per_crowd(self.crowds, members).toDF(
                    *self.crowds.columns
                )
            )
        return _Level(materialise(nodes), materialise(edges), large_events)


def detect_communities(
    graph: CoInvestmentGraph,
    *,
    min_gain: float = 0.002,
    min_share: float = 0.02,
    seed: int = 42
) -> DataFrame:
    """Assign each non-isolated ``investor`` to a ``community``, named after its strongest member.

    ``community_investors`` is the community size, ``strength`` the investor's weighted degree, and
    ``inside_share`` the fraction of that weight within the community.

    A level ends when two consecutive iterations add less than ``min_gain`` to modularity, and the
    algorithm stops when a whole level does. Two communities merge only if the weight between them
    exceeds its expected value by at least ``min_share`` of one's strength; modularity alone would
    merge more and more distinct communities as the graph grows (the resolution limit).
    """
    # Node IDs depend on partitioning, so key the random bits on investor names instead.
    random_bits = graph.investors.select(
        "node", KeyedRandom(seed, "investor").bits("turns").alias("lot")
    )
    nodes, metrics = materialise_with_metrics(
        graph.strengths().join(random_bits, "node"), all=F.sum("strength")
    )
    large_events = graph.crowds and graph.crowds.withColumn(
        "members", F.lit(1).cast("long")
    )
    base_level = _Level(nodes, graph.links, large_events)
    total_strength = float(metrics["all"] or 1)
    members, gain = _optimise_modularity(
        base_level, total_strength, min_gain, min_share=0.0
    )
    level, level_members = base_level, members
    while gain >= min_gain:
        level = level.merged(level_members)
        level_members, gain = _optimise_modularity(
            level, total_strength, min_gain, min_share
        )
        merge_mapping = level_members.toDF("community", "merged")
        remapped = skew_join(members, merge_mapping, ["community"], spread_by=["node"])
        members = materialise(
            remapped.select("node", F.col("merged").alias("community"))
        )
    return graph.named(
        _add_community_stats(base_level, members),
        investor="node",
        community="community",
    )


def summarise_communities(members: DataFrame) -> DataFrame:
    """Aggregate the output of ``detect_communities`` to one row per community.

    Each row has the community's ``investors`` count, ``strength`` and ``inside_share``.
    """
    strength = F.sum("strength")
    return members.groupBy("community").agg(
        F.count(F.lit(1)).alias("investors"),
        strength.alias("strength"),
        (F.sum(F.col("strength") * F.col("inside_share")) / strength).alias(
            "inside_share"
        ),
    )


def modularity(communities: DataFrame) -> DataFrame:
    """Return one row of modularity metrics for the output of ``summarise_communities``.

    Modularity is the intra-community share of edge weight minus the share expected by chance.
    """
    strength = F.col("strength").cast("double")
    internal_share = F.sum(strength * F.col("inside_share")) / F.sum(strength)
    expected_share = F.sum(strength**2) / F.sum(strength) ** 2
    return communities.agg(
        F.count(F.lit(1)).alias("circles"),
        internal_share.alias("inside_share"),
        (internal_share - expected_share).alias("modularity"),
    )


def publish_communities(graph: CoInvestmentGraph, store: Store) -> DataFrame:
    """Publish ``members``, community summaries (``circles``) and modularity (``metrics``)."""
    with store.update() as version:
        members = version.replace("members", detect_communities(graph))
        communities = summarise_communities(members)
        version.replace_all(circles=communities, metrics=modularity(communities))
    return members


def _with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    neighbours = members.toDF("neighbour", "other_community")
    labelled_edges = skew_join(edges, members, ["node"], spread_by=["neighbour"])
    return skew_join(
        labelled_edges, neighbours, ["neighbour"], spread_by=["node"], keys_from=edges
    )


def _count_members_per_crowd(large_events: DataFrame, members: DataFrame) -> DataFrame:
    """Count the investors per large event (``crowd``) and ``community``, as ``present``."""
    community_cols = members.drop("node").columns
    grouped = large_events.join(members, "node").groupBy("crowd", *community_cols)
    return grouped.agg(F.sum("members").alias("present"))


def _optimise_modularity(
    level: _Level, total_strength: float, min_gain: float, min_share: float
) -> tuple[DataFrame, float]:
    """Return the best ``node`` to ``community`` assignment found, and its modularity gain."""
    # A zero-weight self-loop keeps each node's current community among its candidates.
    self_loops = level.nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(0).alias("weight")
    )
    edges = level.links.filter(F.col("node") != F.col("neighbour")).unionByName(
        self_loops
    )
    edges = materialise(
        skew_join(edges, level.nodes, ["node"], spread_by=["neighbour"])
    )
    signatures = level.crowds and compute_node_signatures(level.crowds)

    state = level.nodes.withColumn("community", F.col("node"))
    scores = []
    best_state = edges.limit(0)
    with repeated_join(edges, "neighbour", spread_by=["node"]) as join_edges:
        for iteration in count():
            neighbours = _neighbour_communities(state)
            candidates = join_edges(neighbours)
            weights = (
                _add_crowd_weights(candidates, level, signatures, neighbours)
                if signatures
                else _sum_community_weights(candidates)
            )
            proposed_moves, metrics = materialise_with_metrics(
                _select_best_communities(weights, total_strength, min_share),
                restless=F.count_if(F.col("best") != F.col("community")),
                # Sum in fixed point (millionths) so that the result is independent of row order.
                score=F.sum((F.col("gain_at_home") * 1e6).cast("decimal(28,0)")),
            )
            scores.append(float(metrics["score"] or 0) / 1e6 / total_strength)
            if scores[-1] == max(scores):
                release(best_state)
                best_state = proposed_moves
            if (
                not metrics["restless"]
                or iteration >= 4
                and max(scores) - max(scores[:-2]) < min_gain
            ):
                break
            # Each random bit in ``lot`` selects which of two consecutive iterations a node may move in.
            can_move = F.getbit("lot", F.lit(iteration // 2 % 64)) == iteration % 2
            next_community = F.when(can_move, F.col("best")).otherwise(
                F.col("community")
            )
            state = proposed_moves.select(
                "node", "strength", next_community.alias("community")
            )
    release(edges)
    return best_state.select("node", "community"), max(scores)


def _neighbour_communities(state: DataFrame) -> DataFrame:
    """Return each node as ``neighbour``, with its ``community`` and community strength (``volume``)."""
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    with_volumes = skew_join(state, volumes, ["community"], spread_by=["node"])
    return with_volumes.select(F.col("node").alias("neighbour"), "community", "volume")


def _sum_community_weights(candidates: DataFrame) -> DataFrame:
    """Sum the edge weights from each node to each candidate community, as ``pull``."""
    return candidates.groupBy(*_NODE_COLUMNS, "community", "volume").agg(
        F.sum("weight").alias("pull"),
        F.bool_or(F.col("node").eqNullSafe(F.col("neighbour"))).alias("is_home"),
    )


def _add_crowd_weights(
    candidates: DataFrame, level: _Level, signatures: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Extend ``_sum_community_weights`` with the weights contributed by large events.

    Also adds communities reachable only through large events. Among communities with equal weight
    for a signature, the one with the smallest volume is best. Keeping two per weight, since one may
    be the node's own, is therefore guaranteed to include the node's best candidate.
    """
    signature_events = level.crowds.join(signatures, "node").drop("node").distinct()
    communities = neighbours.withColumnRenamed("neighbour", "node")
    member_counts = materialise(_count_members_per_crowd(level.crowds, communities))
    signature_weights = materialise(
        tiled_join(signature_events, member_counts, ["crowd"])
        .groupBy("kind", "community", "volume")
        .agg(F.sum(F.col("members") * F.col("present")).alias("drawn"))
    )
    release(member_counts)
    top_communities = top_per_group(
        signature_weights, ["kind", "drawn"], ["volume", F.desc("community")], 2
    )
    node_candidates = skew_join(
        level.nodes.join(signatures, "node"),
        top_communities,
        ["kind"],
        spread_by=["node"],
    )
    extra_candidates = node_candidates.select(
        *_NODE_COLUMNS, "community", "volume", F.lit(0).alias("weight")
    )
    weights = _sum_community_weights(
        candidates.unionByName(extra_candidates, allowMissingColumns=True)
    )

    members = F.col("members")
    self_weights = level.crowds.groupBy("node").agg(
        F.sum(members * members).alias("own")
    )
    with_signatures = weights.join(
        self_weights.join(signatures, "node"), "node", "left"
    )
    join_keys = ["kind", "community"]
    joined = skew_join(
        with_signatures,
        signature_weights.drop("volume"),
        join_keys,
        spread_by=["node"],
        how="left",
    )
    event_weight = F.col("drawn") - F.when(F.col("is_home"), F.col("own")).otherwise(0)
    return joined.withColumn("pull", F.col("pull") + F.coalesce(event_weight, F.lit(0)))


def _select_best_communities(
    weights: DataFrame, total_strength: float, min_share: float
) -> DataFrame:
    """Return each node's current ``community`` and its ``best`` one; ties favour the current one."""
    strength = F.col("strength").cast("double")
    is_current = F.col("is_home")
    volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(0)
    gain = F.col("pull") - strength * volume_without_node / total_strength
    return (
        weights.filter(is_current | (gain >= min_share * strength))
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.max(F.when(is_current, F.col("community"))).alias("community"),
            F.max(F.when(is_current, gain)).alias("gain_at_home"),
            F.max(F.struct(gain, is_current, "community"))["community"].alias("best"),
        )
    )


def _add_community_stats(level: _Level, members: DataFrame) -> DataFrame:
    internal_edges = _with_communities(level.links, members).filter(
        "community = other_community"
    )
    weights = internal_edges.select("node", "weight")
    if level.crowds:
        participants = level.crowds.join(members, "node")
        member_counts = _count_members_per_crowd(level.crowds, members)
        with_counts = skew_join(
            participants, member_counts, ["crowd", "community"], spread_by=["node"]
        )
        weights = weights.union(with_counts.select("node", F.col("present") - 1))
    internal_weights = weights.groupBy("node").agg(F.sum("weight").alias("inside"))
    nodes = materialise(
        level.nodes.join(members.toDF("node", "label"), "node")
        .join(internal_weights, "node", "left")
        .withColumn("inside_share", F.coalesce("inside", F.lit(0)) / F.col("strength"))
    )
    communities = nodes.groupBy("label").agg(
        most_frequent(F.col("node"), F.col("strength")).alias("community"),
        F.count(F.lit(1)).alias("community_investors"),
    )
    with_stats = skew_join(nodes, communities, ["label"], spread_by=["node"])
    return with_stats.select(
        "node", "community", "community_investors", "strength", "inside_share"
    )
