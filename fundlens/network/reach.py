"""Investor reachability: connected components and shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.analytics.insights import top_investors
from fundlens.functions.columns import present
from fundlens.network.graph import CoInvestmentGraph
from fundlens.network.pairs import holdings
from fundlens.operators.components import connected_components
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise, materialise_with_count

_LEVELS_PER_TABLE = 16
_SMALL_FRONTIER = 100_000


def find_investor_networks(deals: DataFrame) -> DataFrame:
    """Return each investor's ``network``, labelled by its first investor by name, and its size.

    A network is a connected component of investors linked by shared companies. Linking a company's
    investors to the first of them, its anchor, preserves connectivity with one edge per holding.
    """
    holdings_df = materialise(holdings(deals))
    anchors = holdings_df.groupBy("company_name").agg(F.min("investor").alias("anchor"))
    anchor_edges = materialise(
        skew_join(holdings_df, anchors, ["company_name"], spread_by=["investor"])
        .groupBy("investor", "anchor")
        .count()
    )
    labels = connected_components(anchor_edges.select("investor", "anchor")).toDF(
        "investor", "label"
    )

    # Attribute each company to its anchor to avoid double counting.
    company_count = F.sum(F.when(F.col("investor") == F.col("anchor"), F.col("count")))
    investors = materialise(
        anchor_edges.groupBy("investor")
        .agg(company_count.alias("companies"))
        .join(labels, "investor", "left")
        .withColumn("label", F.coalesce("label", "investor"))
    )
    networks = investors.groupBy("label").agg(
        F.min("investor").alias("network"),
        F.count(F.lit(1)).alias("network_investors"),
        F.sum("companies").alias("network_companies"),
    )
    memberships = skew_join(investors, networks, ["label"], spread_by=["investor"])
    return memberships.drop("label", "companies")


def hops_from(graph: CoInvestmentGraph, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from every ``investor`` in ``sources``, with no depth limit.

    Returns each reachable ``investor``, its minimum ``hops``, and ``introduced_by``, its
    predecessor on a shortest path. Ties go to the first predecessor by name.
    """
    sources, frontier_size = materialise_with_count(
        sources.select("investor", F.lit(0).alias("hops"))
    )
    frontier = sources.join(graph.investors, "investor").select(
        "node", "hops", F.lit(None).cast("long").alias("value")
    )
    visited = previous_frontier = frontier
    with graph.messaging() as gather:
        for hops in count(1):
            messages = frontier.select("node", F.col("node").alias("value"))
            neighbours = gather(
                messages, F.min("value"), few=frontier_size <= _SMALL_FRONTIER
            )
            # Edges are undirected, so any visited neighbour is in the current or previous frontier.
            unvisited = neighbours.join(
                frontier.unionByName(previous_frontier), "node", "anti"
            )
            previous_frontier = frontier
            frontier, frontier_size = materialise_with_count(
                unvisited.withColumn("hops", F.lit(hops))
            )
            if frontier_size == 0:
                break
            visited = visited.unionByName(frontier)
            if hops % _LEVELS_PER_TABLE == 0:
                visited = materialise(visited)
    non_sources = graph.named(
        visited.filter(F.col("hops") > 0), investor="node", introduced_by="value"
    )
    return non_sources.unionByName(sources, allowMissingColumns=True)


def hops_from_most_active(deals: DataFrame) -> DataFrame:
    """Return each investor's distance from the one with the most deals, or null if unreachable."""
    distances = hops_from(
        CoInvestmentGraph(deals), top_investors(deals, 1).select("investor")
    )
    all_investors = deals.filter(present("investor")).select("investor").distinct()
    return all_investors.join(distances, "investor", "left")
