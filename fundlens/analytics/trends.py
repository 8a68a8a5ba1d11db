"""Funding trends. Deals are pre-aggregated, so window sizes depend on periods, not deal counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.analytics.insights import aggregate_funding
from fundlens.functions import money
from fundlens.functions.amounts import is_valid_amount
from fundlens.functions.columns import present, sum_if


def sector_growth(deals: DataFrame) -> DataFrame:
    """Compute each sector's yearly funding, year-over-year growth and share of annual funding."""
    sector_window = Window.partitionBy("sector").orderBy(F.col("year").cast("long"))
    previous_total = money.total(sector_window.rangeBetween(-1, -1))
    year_total = money.total(Window.partitionBy("year"))
    return aggregate_funding(
        deals.filter(present("sector", "year")), "sector", "year"
    ).select(
        "sector",
        "year",
        "deals",
        money.total().alias("total_funding"),
        previous_total.alias("previous_total"),
        F.try_divide(money.total(), previous_total).alias("growth_factor"),
        F.try_divide(money.total(), year_total).alias("share_of_year"),
    )


def monthly_series(deals: DataFrame) -> DataFrame:
    """Return every month from each sector's first to last deal, with trailing 12-month totals."""
    month_start = F.trunc("date", "month").alias("month_start")
    monthly_totals = aggregate_funding(
        deals.filter(present("sector", "date")), "sector", month_start
    )

    # Fill gaps by exploding each month into itself plus a zero row for each missing month after it.
    sector_window = Window.partitionBy("sector").orderBy("month_start")
    month_index = 12 * F.year("month_start") + F.month("month_start")
    gap_months = F.coalesce(
        F.lead(month_index).over(sector_window) - month_index - 1, F.lit(0)
    )
    has_deals = F.col("offset") == 0
    gap_filled = (
        monthly_totals.withColumn("quiet_months", gap_months)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            "sector",
            F.add_months("month_start", "offset").alias("month_start"),
            *(
                F.when(has_deals, F.col(c)).otherwise(0).alias(c)
                for c in ("deals", *money.PARTIAL_SUM_COLUMNS)
            ),
        )
    )
    trailing_window = sector_window.rowsBetween(-11, Window.currentRow)
    return gap_filled.select(
        "sector",
        "month_start",
        "deals",
        money.total().alias("total_funding"),
        F.sum("deals").over(trailing_window).alias("deals_12m"),
        money.total(trailing_window).alias("funding_12m"),
    )


def converted_yearly_trend(deals: DataFrame, rupee_rates: DataFrame) -> DataFrame:
    """Compute yearly funding in millions of dollars from deals with a ``currency`` column.

    Rupees are converted at the latest exchange rate as of the deal date. Rupee deals that predate
    the first rate are counted as unconverted and excluded from the total. Rates are forward-filled
    over daily totals, so the unpartitioned window processes at most three rows per date.
    """
    is_rupee = F.col("in_rupees")
    rate = F.col("rate")
    deal_count = F.col("deals")
    daily_totals = aggregate_funding(
        deals.filter(present("date")),
        "date",
        (F.col("currency") == "rupee").alias("in_rupees"),
    )
    daily_rates = (
        rupee_rates.filter(is_valid_amount(F.col("rupees_per_dollar")))
        .groupBy(F.col("rate_date").alias("date"))
        .agg(F.max("rupees_per_dollar").alias("rate"))
    )
    converted_totals = (
        daily_totals.unionByName(daily_rates, allowMissingColumns=True)
        .withColumn("rate", F.last(rate, ignorenulls=True).over(Window.orderBy("date")))
        .filter(deal_count.isNotNull())
        .withColumn("dollars", money.total() / F.when(is_rupee, rate).otherwise(1.0))
    )
    yearly_totals = converted_totals.groupBy(F.year("date").alias("year")).agg(
        F.sum(deal_count).alias("deals"),
        sum_if(is_rupee, deal_count).alias("rupee_deals"),
        sum_if(is_rupee & rate.isNull(), deal_count).alias("unconverted_deals"),
        *money.partial_sums(F.col("dollars")),
    )
    return yearly_totals.withColumn(
        "total_usd_m", money.total_or_zero() / 1_000_000
    ).drop(*money.PARTIAL_SUM_COLUMNS)
