"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node picks as its representative the first of itself and its neighbours in a
pseudo-random ordering, and edges are rewritten between representatives. Each new ordering shrinks
the graph by a constant factor regardless of topology, so a long path takes O(log n) passes. An
ordering is reused for a few passes, during which a well-connected graph contracts to its first
node. The neighbours of a high-degree node are only aggregated, never collected into a list.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise, materialise_with_count, release

_PASSES_PER_ORDERING = 4


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    directions = (
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in ((src_col, dst_col), (dst_col, src_col))
    )
    other_cols = (name for name in edges.columns if name not in (src_col, dst_col))
    return edges.select(F.inline(F.array(*directions)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    ``edges`` must have two non-null columns of the same orderable type. Each component is labelled
    deterministically with one of its nodes.
    """
    remaining_edges, edge_count = materialise_with_count(
        _simplify_edges(edges.toDF("low", "high"))
    )
    mappings = []
    for iteration in count():
        if edge_count == 0:
            break
        mappings.append(
            materialise(
                _choose_representatives(
                    remaining_edges, seed=iteration // _PASSES_PER_ORDERING
                )
            )
        )
        previous_edges = remaining_edges
        remaining_edges, edge_count = materialise_with_count(
            _contract_edges(previous_edges, mappings[-1])
        )
        release(previous_edges)
    if not mappings:
        return remaining_edges.toDF("node", "component")

    labels = mappings.pop()
    while mappings:
        final_labels = labels.toDF("chosen", "final")
        labels = skew_join(
            mappings.pop(), final_labels, ["chosen"], spread_by=["node"], how="left"
        ).select("node", F.coalesce("final", "chosen").alias("chosen"))
    return labels.toDF("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("low", "high").alias("low"),
        F.greatest("low", "high").alias("high"),
    )
    return edges.filter(F.col("low") != F.col("high")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbour = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("node"))
        for name in ("node", "neighbour")
    )
    representative = F.min(F.least(node, neighbour))["node"]
    return (
        symmetrise_edges(edges, "low", "high")
        .groupBy("node")
        .agg(representative.alias("chosen"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, opposite in (("low", "high"), ("high", "low")):
        renamed = representatives.toDF(endpoint, f"new_{endpoint}")
        joined = skew_join(
            joined, renamed, [endpoint], spread_by=[opposite], keys_from=edges
        )
    return _simplify_edges(joined.select("new_low", "new_high").toDF("low", "high"))
