"""Funding analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import (
    breakdowns,
    estimates,
    insights,
    investors,
    journeys,
    trends,
)
from fundlens.cleaning.recipe import clean_with_currency
from fundlens.sources.scratch import output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table


def _read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def sector_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count, total and mean funding per sector."""
    return insights.sector_funding(_read_deals(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 (company, sector) pairs by total funding."""
    return insights.top_companies(_read_deals(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count and funding in millions per year."""
    return insights.yearly_trend(_read_deals(spark, data_dir))


def round_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count and mean funding per funding round."""
    return insights.round_distribution(_read_deals(spark, data_dir))


def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 investors by deal count, with the total each invested."""
    return insights.top_investors(_read_deals(spark, data_dir))


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by deal count."""
    return insights.city_hotspots(_read_deals(spark, data_dir))


def insight_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the six standard query results in one store version and return their union."""
    with Store(spark, output_folder(spark, output, "insights")).update() as version:
        results = insights.write_answers(_read_deals(spark, data_dir), version)
    return insights.union_answers(results)


def top_companies_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 companies by total funding across all their sectors."""
    return insights.top_companies_by_name(_read_deals(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by total funding, with their rank."""
    return insights.company_leaderboard(_read_deals(spark, data_dir))


def top_companies_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 companies by funding per sector and year, with their share of its total."""
    return insights.sector_year_leaders(_read_deals(spark, data_dir))


def funding_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, maximum, mean and median deal size per sector and round."""
    return breakdowns.deal_size_stats(_read_deals(spark, data_dir))


def funding_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by every combination of sector, year and round, with subtotals."""
    return breakdowns.funding_cube(_read_deals(spark, data_dir))


def sector_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's year-over-year growth and share of annual funding."""
    return trends.sector_growth(_read_deals(spark, data_dir))


def monthly_rolling_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per sector, with trailing 12-month totals."""
    return trends.monthly_series(_read_deals(spark, data_dir))


def yearly_trend_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's yearly funding in dollars, converting rupees as of each deal date."""
    deals = clean_with_currency(read_text_table(spark, data_dir, "raw_deals"))
    return trends.converted_yearly_trend(
        deals, read_table(spark, data_dir, "rupee_rates")
    )


def company_funding_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ordered rounds with cumulative funding and days between rounds."""
    return journeys.funding_timeline(_read_deals(spark, data_dir))


def round_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median duration of each round-to-round transition."""
    return journeys.round_transitions(_read_deals(spark, data_dir))


def seed_cohort_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each yearly seed cohort's progression through Series A, B and C."""
    return journeys.seed_cohorts(_read_deals(spark, data_dir))


def investor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each investor's activity, portfolio size, median deal size and top sector."""
    return investors.summarise_portfolios(_read_deals(spark, data_dir))


def investor_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal with its investor's activity over the preceding year."""
    return investors.add_trailing_activity(_read_deals(spark, data_dir))


def approx_funding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deal size percentiles per round and overall."""
    return estimates.amount_percentiles(_read_deals(spark, data_dir))


def approx_distinct_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store sketches per sector and year, then estimate distinct company and investor counts."""
    store = Store(spark, output_folder(spark, output, "activity"))
    sketches = estimates.activity_sketches(_read_deals(spark, data_dir))
    return estimates.roll_up_activity(store.replace("activity_sketches", sketches))


def approx_heavy_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter investors (at least 1% of the raw export) without counting every name."""
    return estimates.find_frequent_investors(read_table(spark, data_dir, "raw_deals"))
