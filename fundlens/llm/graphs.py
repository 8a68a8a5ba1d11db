"""Group near-duplicates into connected components, each labelled with its smallest id."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.tasks import Batches, map_batches
from fundlens.operators.components import connected_components
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise, materialise_with_metrics, release

EDGES_PER_TASK = 1_000_000


def smallest_reachable(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` with the smallest id in its component as ``component``.

    ``links`` is an edge list with two integer columns. Each task contracts its edges to local
    roots, about ``links_per_task`` (16 MB by default) at a time. Roots that share a node are then
    merged in distributed passes. The result does not depend on how the edges are partitioned.
    """
    links = links.toDF("one", "other").filter("one != other")
    local_roots, metrics = materialise_with_metrics(
        map_batches(
            links, partial(_contract_edges, links_per_task), "node long, root long"
        )
        .repartition("node")
        .distinct()
        .withColumn("component", F.min("root").over(Window.partitionBy("node"))),
        bridges=F.count_if(F.col("root") != F.col("component")),
    )
    labelled = local_roots.filter("root = component")
    intermediates = [local_roots]
    if metrics["bridges"]:
        intermediates.append(
            min_roots := _find_min_roots(local_roots.select("root", "component"))
        )
        joined = skew_join(
            labelled, min_roots, ["root"], spread_by=["node"], how="left"
        )
        labelled = joined.withColumn("component", F.coalesce("smallest", "root"))
    components = materialise(labelled.select("node", "component"))
    release(*intermediates)
    return components


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_min_roots(root_edges: DataFrame) -> DataFrame:
    components = materialise(connected_components(root_edges).toDF("root", "group"))
    min_roots = components.groupBy("group").agg(F.min("root").alias("smallest"))
    root_mapping = materialise(
        skew_join(components, min_roots, ["group"], spread_by=["root"]).drop("group")
    )
    release(components)
    return root_mapping


def _contract_edges(links_per_task: int, batches: Batches) -> Batches:
    edge_chunks, num_buffered = [], 0
    for batch in batches:
        edge_chunks.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        num_buffered += len(batch)
        if num_buffered >= links_per_task:
            yield _label_nodes(edge_chunks)
            edge_chunks, num_buffered = [], 0
    if edge_chunks:
        yield _label_nodes(edge_chunks)


def _label_nodes(edge_chunks: list[np.ndarray]) -> pa.RecordBatch:
    nodes, node_indices = np.unique(
        np.concatenate(edge_chunks, dtype=np.int64).ravel(), return_inverse=True
    )
    roots = find_component_roots(len(nodes), node_indices[::2], node_indices[1::2])
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
