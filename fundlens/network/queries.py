"""Network queries over the deals stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.network import pairs, reach
from fundlens.network.communities import publish_communities
from fundlens.network.graph import CoInvestmentGraph
from fundlens.network.influence import pagerank
from fundlens.network.overlap import similar_portfolios
from fundlens.sources.scratch import output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investor pairs that share funding rounds, and how often they do."""
    return pairs.co_investor_pairs(read_table(spark, data_dir, "companies"))


def investor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of investors linked by shared portfolio companies."""
    return reach.find_investor_networks(read_table(spark, data_dir, "companies"))


def investor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's PageRank in the co-investment graph, to within 0.1%."""
    return pagerank(CoInvestmentGraph(read_table(spark, data_dir, "companies")))


def investor_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's shortest-path distance in hops from the most active investor."""
    return reach.hops_from_most_active(read_table(spark, data_dir, "companies"))


def investor_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the community of each investor that has co-investors."""
    store = Store(spark, output_folder(spark, output, "circles"))
    return publish_communities(
        CoInvestmentGraph(read_table(spark, data_dir, "companies")), store
    )


def similar_investor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investor pairs, such as sister funds, with portfolio Jaccard similarity >= 0.5."""
    return similar_portfolios(read_table(spark, data_dir, "companies"))
