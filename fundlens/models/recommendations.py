"""Recommend new investors for a company based on its existing investors' co-investments.

Each investor has a ranked list of co-investors, scored by their share of its co-investments. A
global popularity list scores all investors by their share of all holdings. A candidate's score is
its maximum across the lists of the company's investors and the popularity list. A company with k
investors excludes at most k entries per list, so reading the first N + k entries of each list gives
the exact top N.

Co-investors linked only through large events (``crowds``) are stored in one list shared by all
investors in the same set of large events. A company reads each shared list once, using whichever
of its investors gives the highest scores.

Lists are joined to companies in pages, after which only the top candidates are kept.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import present
from fundlens.models.evaluation import report_metrics
from fundlens.network.graph import CROWD_SIZE, CoInvestmentGraph
from fundlens.network.pairs import holdings
from fundlens.operators.joins import cross_join_single_rows, skew_join, tiled_join
from fundlens.operators.ordering import sequence_groups, top_per_group
from fundlens.session import partitions_for_count
from fundlens.sources.scratch import materialise, materialise_with_count
from fundlens.sources.store import Store

# Added to an investor's co-investment count, so that a single shared round is weak evidence.
_SMOOTHING = 20.0
_ENTRIES_PER_PAGE = 16
# A company's candidates are split across several tasks when its read depth exceeds this.
_DEPTH_PER_PART = 64
_LINK_COLUMNS = ["company_name", "investor"]


def generate_candidates(
    deals: DataFrame, count: int, crowd_size: int = CROWD_SIZE
) -> DataFrame:
    """Return candidate new investors per funded company, always including its top ``count``.

    ``score`` is the model score. ``popularity``, where not null, is the score from the popularity
    list alone; the top ``count`` candidates by popularity are also included.
    """
    holdings_df, num_holdings = materialise_with_count(holdings(deals))
    graph = CoInvestmentGraph(deals, crowd_size)
    pages = materialise(_paginate_entries(_build_ranked_lists(graph, holdings_df)))
    last_pages = pages.groupBy("via").agg(F.max("page").alias("last_page"))
    depths = holdings_df.groupBy("company_name").agg(
        (F.count(F.lit(1)) + count).alias("depth")
    )
    investors = materialise(
        skew_join(holdings_df, depths, ["company_name"], spread_by=["investor"])
    )

    company_lists = skew_join(
        investors,
        _map_investors_to_lists(graph),
        ["investor"],
        spread_by=["company_name"],
    )
    company_lists = company_lists.drop("investor")
    if graph.crowds is not None:
        grouped_lists = company_lists.groupBy("company_name", "depth", "via")
        company_lists = grouped_lists.agg(F.min("scale").alias("scale"))
    popularity_lookups = investors.select(
        "company_name", "depth", F.lit(float(num_holdings)).alias("scale")
    ).distinct()
    lookups = materialise(
        company_lists.unionByName(popularity_lookups, allowMissingColumns=True)
    )
    max_page = F.least(F.floor((F.col("depth") - 1) / _ENTRIES_PER_PAGE), "last_page")
    page_lookups = skew_join(
        lookups, last_pages, ["via"], spread_by=["company_name"]
    ).withColumn("page", F.explode(F.sequence(F.lit(0), max_page)))
    page_lookups = materialise(page_lookups.drop("last_page"))
    remaining_depth = F.col("depth") - F.col("page") * _ENTRIES_PER_PAGE
    matched_pages = skew_join(
        page_lookups, pages, ["via", "page"], spread_by=["company_name"]
    ).select(
        "company_name",
        "depth",
        "scale",
        (~present("via")).alias("is_market"),
        F.slice("entries", 1, remaining_depth.cast("int")).alias("entries"),
    )
    # Add existing investors with a null weight, which marks them for exclusion.
    exclusion_entries = F.array(
        F.struct("investor", F.lit(None).cast("long").alias("weight"))
    )
    exclusions = investors.select(
        "company_name", "depth", exclusion_entries.alias("entries")
    )
    candidates = matched_pages.unionByName(exclusions, allowMissingColumns=True)
    return _leaders(
        candidates,
        count,
        partitions_for_count(deals.sparkSession, num_holdings * count),
    )


def _paginate_entries(entries: DataFrame) -> DataFrame:
    """Collect the sorted ``entries`` of each list (keyed by ``via``) into one row per ``page``."""
    page = F.floor((F.col("position") - 1) / _ENTRIES_PER_PAGE).alias("page")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("position", "investor", "weight"))
    )
    page_entries = F.transform(
        sorted_entries, lambda entry: entry.dropFields("position")
    )
    return entries.groupBy("via", page).agg(page_entries.alias("entries"))


def _leaders(candidates: DataFrame, count: int, num_partitions: int) -> DataFrame:
    """Keep the top ``count`` new investors by score or popularity per company and hash bucket."""

    def assign_bucket(entry: Column) -> Column:
        return F.pmod(
            F.xxhash64(entry["investor"]), F.ceil(F.col("depth") / _DEPTH_PER_PART)
        )

    def is_top_ranked(score_col: str) -> Column:
        window = Window.partitionBy("company_name", "part").orderBy(
            F.desc(score_col), "investor"
        )
        return present(score_col) & (F.row_number().over(window) <= count)

    score = F.col("weight") / F.col("scale")
    return (
        candidates.withColumn(
            "part", F.explode(F.array_distinct(F.transform("entries", assign_bucket)))
        )
        .withColumn(
            "entries",
            F.filter("entries", lambda entry: assign_bucket(entry) == F.col("part")),
        )
        .repartition(num_partitions, "company_name", "part")
        .select("company_name", "part", "scale", "is_market", F.inline_outer("entries"))
        .groupBy(*_LINK_COLUMNS, "part")
        .agg(
            F.max(score).alias("score"),
            F.max(F.when(F.col("is_market"), score)).alias("popularity"),
            F.bool_and(present("weight")).alias("is_new"),
        )
        .filter("is_new")
        .withColumn("leads", is_top_ranked("score") | is_top_ranked("popularity"))
        .filter("leads")
        .select(*_LINK_COLUMNS, "score", "popularity")
    )


def _map_investors_to_lists(graph: CoInvestmentGraph) -> DataFrame:
    """Map each ``investor`` to its list keys (``via``) and its score denominator (``scale``)."""
    nodes = graph.strengths().join(graph.investors, "node")
    list_keys = [F.col("node").cast("string")]
    if graph.crowds is not None:
        nodes = nodes.join(graph.kinds, "node", "left")
        list_keys = [*list_keys, "kind"]
    list_key = F.explode(F.array_compact(F.array(*list_keys)))
    scale = F.col("strength") + _SMOOTHING
    return materialise(
        nodes.select("investor", list_key.alias("via"), scale.alias("scale"))
    )


def _build_ranked_lists(graph: CoInvestmentGraph, holdings_df: DataFrame) -> DataFrame:
    """Return each list entry's ``investor``, ``weight`` and ``position``.

    ``via`` is the list key, which is null for the global popularity list.
    """
    weight = (F.col("weight") + F.col("shared")).alias("weight")
    list_key = F.col("node").cast("string").alias("via")
    edges = graph.links_with_crowds().select(list_key, "neighbour", weight)
    if graph.crowds is not None:
        overlaps = tiled_join(
            graph.meetings, graph.kinds.toDF("node", "other_kind"), ["other_kind"]
        )
        edges = edges.union(overlaps.select("kind", "node", "shared"))
    popularity = holdings_df.groupBy("investor").agg(F.count(F.lit(1)).alias("weight"))
    co_investors = graph.named(edges, investor="neighbour")
    entries = materialise(
        co_investors.unionByName(popularity, allowMissingColumns=True)
    )
    with_sort_key = entries.withColumn("cost", -F.col("weight"))
    return sequence_groups(with_sort_key, "via", ["cost", "investor"]).drop("cost")


def best(candidates: DataFrame, score_col: str, count: int) -> DataFrame:
    """Return each company's top ``count`` candidates by ``score_col``, with their ``rank``."""
    order_by = [F.desc(score_col), "investor"]
    top = top_per_group(
        candidates.filter(present(score_col)), ["company_name"], order_by, count
    )
    return top.select("company_name", "rank", "investor", score_col)


def train_and_test(
    deals: DataFrame, store: Store, test_from: date, count: int = 5
) -> DataFrame:
    """Recommend ``count`` investors per company from the deals before ``test_from``.

    Writes ``suggestions`` and ``metrics`` to the store. The metrics count the companies that a
    recommended investor later funded, for both the model and the popularity baseline.
    """
    train_deals = deals.filter(F.col("date") < test_from)
    test_holdings = holdings(deals.filter(F.col("date") >= test_from))
    new_holdings = materialise(
        test_holdings.join(holdings(train_deals), _LINK_COLUMNS, "anti")
    )
    candidates = materialise(generate_candidates(train_deals, count))

    def count_companies(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(F.count_distinct("company_name").alias(alias))

    with store.update() as version:
        suggestions = version.replace("suggestions", best(candidates, "score", count))
        metrics = cross_join_single_rows(
            count_companies(new_holdings, "tested"),
            count_companies(
                suggestions.join(new_holdings, _LINK_COLUMNS), "model_hits"
            ),
            count_companies(
                best(candidates, "popularity", count).join(new_holdings, _LINK_COLUMNS),
                "baseline_hits",
            ),
        )
        report_metrics(version, metrics)
    return suggestions
