"""The six standard funding queries and the rankings derived from them.

Amounts are summed exactly, then rounded half up to the cent. Ties are broken by name, nulls last,
to keep rankings deterministic.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from fundlens.functions import money
from fundlens.functions.columns import present
from fundlens.operators.ordering import top_per_group
from fundlens.session import fits_broadcast, run_concurrently
from fundlens.sources.scratch import materialise, release
from fundlens.sources.store import Version

ROW_COUNTS_KEY = "answer_row_counts"

# These queries each group by one low-cardinality column and share a single scan of the deals.
_SUBTOTAL_KEYS = {
    "sector_funding": "sector",
    "yearly_trend": "year",
    "round_distribution": "round",
    "city_hotspots": "city",
}


def aggregate_funding(deals: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the deal count and ``money.partial_sums`` of the funding amount per group.

    The input can be individual deals or subtotals that were already aggregated this way.
    """
    return deals.groupBy(*keys).agg(*_funding_aggregates(deals))


def _funding_aggregates(deals: DataFrame) -> list[Column]:
    if money.UNITS_COLUMN in deals.columns:
        return [F.sum("deals").alias("deals"), *money.merge_partial_sums()]
    return [
        F.count(F.lit(1)).alias("deals"),
        *money.partial_sums(F.col("funding_amount")),
    ]


def _ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    return [F.desc(measure), *map(F.asc_nulls_last, tie_breakers)]


def sector_summary(subtotals: DataFrame) -> DataFrame:
    """Build the ``sector_funding`` result from one ``aggregate_funding`` row per sector."""
    return subtotals.select(
        "sector",
        "deals",
        money.rounded_total().alias("total_funding"),
        money.rounded_total(F.col("deals")).alias("avg_funding"),
    ).orderBy(_ranking_order("total_funding", "sector"))


def sector_funding(deals: DataFrame) -> DataFrame:
    """Return deal count, total and mean funding per sector, including null, by descending total."""
    return sector_summary(aggregate_funding(deals, "sector"))


def top_companies(deals: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` (company, sector) pairs by total funding."""
    return (
        aggregate_funding(deals, "company_name", "sector")
        .select("company_name", "sector", money.rounded_total().alias("total_raised"))
        .orderBy(_ranking_order("total_raised", "company_name", "sector"))
        .limit(count)
    )


def yearly_trend(deals: DataFrame) -> DataFrame:
    """Return deal count and funding in millions (no currency conversion) per year with deals."""
    return (
        aggregate_funding(deals.filter(present("year")), "year")
        .select("year", "deals", money.rounded_total(1_000_000).alias("total_usd_m"))
        .orderBy("year")
    )


def round_distribution(deals: DataFrame) -> DataFrame:
    """Return deal count and mean funding per round, including null, by descending mean."""
    return (
        aggregate_funding(deals, "round")
        .select(
            "round", "deals", money.rounded_total(F.col("deals")).alias("avg_funding")
        )
        .orderBy(_ranking_order("avg_funding", "round"))
    )


def top_investors(deals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` investors by deal count, with the total each invested."""
    return (
        aggregate_funding(deals.filter(present("investor")), "investor")
        .orderBy(_ranking_order("deals", "investor"))
        .limit(count)
        .select("investor", "deals", money.rounded_total().alias("total_deployed"))
    )


def city_hotspots(deals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` cities by deal count, grouped by name regardless of country."""
    cities = aggregate_funding(deals.filter(present("city")), "city").select(
        "city", "deals"
    )
    return cities.orderBy(_ranking_order("deals", "city")).limit(count)


class Question(NamedTuple):
    """A standard query definition: its function, ranking column and total amount column."""

    answer: Callable[[DataFrame], DataFrame]
    ranked_by: str | None
    total: str | None


QUESTIONS = {
    "sector_funding": Question(sector_funding, "total_funding", "total_funding"),
    "top_companies": Question(top_companies, "total_raised", "total_raised"),
    "yearly_trend": Question(yearly_trend, None, "total_usd_m"),
    "round_distribution": Question(round_distribution, "avg_funding", None),
    "top_investors": Question(top_investors, "deals", "total_deployed"),
    "city_hotspots": Question(city_hotspots, "deals", None),
}


def write_answers(deals: DataFrame, version: Version) -> dict[str, DataFrame]:
    """Write each standard query's result under the query name and return the stored tables.

    The row count of each result is recorded in ``version.notes`` under ``ROW_COUNTS_KEY``.
    """
    observations = {name: Observation() for name in QUESTIONS}

    def write_results(**inputs: DataFrame) -> None:
        row_count = F.count(F.lit(1)).alias("rows")
        results = {name: QUESTIONS[name].answer(df) for name, df in inputs.items()}
        version.replace_all(
            **{
                name: results[name].observe(observations[name], row_count)
                for name in results
            }
        )

    def write_from_subtotals() -> None:
        keys = list(_SUBTOTAL_KEYS.values())
        grouped = deals.groupingSets([[key] for key in keys], *keys)
        grouping_key = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys))
        materialised = materialise(
            grouped.agg(grouping_key.alias("by"), *_funding_aggregates(deals))
        )
        subtotals = (
            materialised.coalesce(1) if fits_broadcast(materialised) else materialised
        )
        write_results(
            **{
                name: subtotals.filter(F.col("by") == key)
                for name, key in _SUBTOTAL_KEYS.items()
            }
        )
        release(materialised)

    other_inputs = {name: deals for name in QUESTIONS if name not in _SUBTOTAL_KEYS}
    run_concurrently(
        deals.sparkSession, write_from_subtotals, partial(write_results, **other_inputs)
    )
    version.notes[ROW_COUNTS_KEY] = {
        name: obs.get["rows"] for name, obs in observations.items()
    }
    return {name: version.read(name) for name in QUESTIONS}


def union_answers(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the small standard query results, adding each row's ``position`` within its result."""
    return reduce(
        DataFrame.unionByName, (_to_common_schema(*item) for item in results.items())
    )


def _to_common_schema(name: str, result: DataFrame) -> DataFrame:
    query = QUESTIONS[name]
    label_col, *other_cols = result.columns

    def col_or_null(col_name: str | None, data_type: str) -> Column:
        return (F.col(col_name) if col_name in other_cols else F.lit(None)).cast(
            data_type
        )

    order = (
        _ranking_order(query.ranked_by, *result.columns)
        if query.ranked_by
        else [label_col]
    )
    return result.select(
        F.lit(name).alias("insight"),
        F.row_number().over(Window.orderBy(order)).alias("position"),
        F.col(label_col).cast("string").alias("label"),
        col_or_null("sector", "string").alias("sector"),
        col_or_null("deals", "long").alias("deals"),
        col_or_null(query.total, "double").alias("total"),
        col_or_null("avg_funding", "double").alias("average"),
    )


def top_companies_by_name(deals: DataFrame, count: int = 15) -> DataFrame:
    """Return top companies by funding across sectors, each with its alphabetically first sector."""
    return (
        aggregate_funding(deals, "company_name", "sector")
        .groupBy("company_name")
        .agg(F.min("sector").alias("sector"), *money.merge_partial_sums())
        .select("company_name", "sector", money.rounded_total().alias("total_raised"))
        .orderBy(_ranking_order("total_raised", "company_name"))
        .limit(count)
    )


def company_leaderboard(deals: DataFrame, count: int = 10) -> DataFrame:
    """Return ``top_companies`` with a 1-based ``rank`` column."""
    rank = F.row_number().over(
        Window.orderBy(_ranking_order("total_raised", "company_name", "sector"))
    )
    return top_companies(deals, count).select(rank.alias("rank"), "*")


def sector_year_leaders(deals: DataFrame, count: int = 3) -> DataFrame:
    """Return the top companies by funding per sector and year, with their share of its total."""
    keys = ["sector", "year"]
    companies = aggregate_funding(
        deals.filter(present(*keys, "company_name")), *keys, "company_name"
    )
    company_totals = companies.select(
        *keys, "company_name", money.rounded_total().alias("total_raised")
    )
    leaders = top_per_group(
        company_totals, keys, _ranking_order("total_raised", "company_name"), count
    )
    group_totals = company_totals.groupBy(*keys).agg(
        *money.partial_sums(F.col("total_raised"))
    )
    share = F.try_divide("total_raised", money.total())
    return leaders.join(group_totals, keys).select(
        *keys, "rank", "company_name", "total_raised", share.alias("share")
    )
