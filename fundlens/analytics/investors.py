"""Investor profiles. Deals are pre-aggregated because the investor key can be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import money
from fundlens.functions.columns import most_frequent, present
from fundlens.operators.joins import skew_join
from fundlens.operators.medians import exact_medians


def summarise_portfolios(deals: DataFrame) -> DataFrame:
    """Summarise investor activity, portfolio size, median deal size, top sector and concentration.

    ``concentration`` is the Herfindahl index: the sum of each sector's squared share of the
    investor's deals. It is 1 for a single-sector investor.
    """
    amount = F.col("funding_amount")
    count = F.col("count").cast("double")
    investor_deals = deals.filter(present("investor"))
    activity = investor_deals.groupBy("investor").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_distinct("company_name").alias("funded_companies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *money.partial_sums(amount),
    )
    sector_counts = (
        investor_deals.filter(present("sector")).groupBy("investor", "sector").count()
    )
    sector_stats = sector_counts.groupBy("investor").agg(
        most_frequent(F.col("sector"), count).alias("top_sector"),
        (F.sum(count * count) / (F.sum(count) * F.sum(count))).alias("concentration"),
    )
    return (
        activity.join(
            exact_medians(investor_deals, ["investor"], amount, "median_ticket"),
            "investor",
        )
        .join(sector_stats, "investor", "left")
        .select(
            "investor",
            "deals",
            "funded_companies",
            money.total().alias("total_deployed"),
            "median_ticket",
            "first_date",
            "last_date",
            "top_sector",
            "concentration",
        )
    )


def add_trailing_activity(deals: DataFrame, days: int = 365) -> DataFrame:
    """Return each dated deal with its investor's activity in the ``days`` before the deal date.

    ``is_record`` flags a deal larger than every deal in that window. The window runs over daily
    aggregates per investor, and the result is joined back to the deals.
    """
    amount = F.col("funding_amount")
    keys = ["investor", "date"]
    investor_deals = deals.filter(present(*keys)).select("id", *keys, amount)
    trailing_window = (
        Window.partitionBy("investor")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    trailing_stats = (
        investor_deals.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.max(amount).alias("largest"),
            *money.partial_sums(amount),
        )
        .select(
            *keys,
            F.coalesce(F.sum("deals").over(trailing_window), F.lit(0)).alias(
                "prior_deals"
            ),
            money.total_or_zero(trailing_window).alias("prior_deployed"),
            F.max("largest").over(trailing_window).alias("record"),
        )
    )
    is_record = F.coalesce(amount > F.col("record"), F.lit(False))
    return skew_join(investor_deals, trailing_stats, keys, spread_by=["id"]).select(
        "id", *keys, "prior_deals", "prior_deployed", is_record.alias("is_record")
    )
