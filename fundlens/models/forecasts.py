"""Forecast each sector's monthly deal count one year ahead.

Each sector's trend is a linear fit to its yearly totals, which removes seasonality, with recent
years weighted more heavily. A single sector has too few deals to estimate seasonality reliably, so
the seasonal factor for each calendar month is pooled across all sectors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import present, sum_if
from fundlens.models.evaluation import report_metrics
from fundlens.sources.store import Store

# Weight of each year relative to the following year.
_YEARLY_DISCOUNT = 0.6
# Pseudo-count, in deals, that shrinks each month's seasonal factor towards 1.
_SEASON_SHRINKAGE = 200.0


def forecast_year(deals: DataFrame, first_year: int, year: int) -> DataFrame:
    """Forecast monthly deal counts for ``year`` from the history since ``first_year``.

    Requires at least two years of history. Returns one row per sector with earlier deals and
    ``month_start``, with ``forecast_deals``, the ``actual_deals`` known so far, and
    ``baseline_deals``, the count for the same month of the previous year.
    """
    training_years = range(first_year, year)
    count = F.col("count")
    deal_year = F.col("deal_year")
    month = F.col("month")
    monthly_counts = (
        deals.filter(present("sector") & F.year("date").between(first_year, year))
        .groupBy(
            "sector", F.year("date").alias("deal_year"), F.month("date").alias("month")
        )
        .count()
    )
    sectors = monthly_counts.filter(deal_year < year).select("sector").distinct()
    calendar = sectors.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    counts_by_year = F.array(
        *(sum_if(deal_year == yr, count) for yr in (*training_years, year))
    )
    grouped = calendar.join(monthly_counts, ["sector", "month"], "left").groupBy(
        "sector", "month"
    )

    def get_deal_count(yr: int) -> Column:
        return F.col("by_year")[yr - first_year]

    def predict_trend(yr: int) -> Column:
        years_ahead = (yr - year) + (month - 6.5) / 12
        return F.greatest(
            (F.col("level") + F.col("slope") * years_ahead) / 12, F.lit(0.0)
        )

    totals = [
        F.sum(get_deal_count(yr)).over(Window.partitionBy("sector"))
        for yr in training_years
    ]
    month_window = Window.partitionBy("month")
    observed, expected = (
        F.sum(sum(map(count_fn, training_years))).over(month_window) + _SEASON_SHRINKAGE
        for count_fn in (get_deal_count, predict_trend)
    )
    return (
        grouped.agg(counts_by_year.alias("by_year"))
        .withColumns(_fit_linear_trend(totals))
        .select(
            "sector",
            F.make_date(F.lit(year), month, F.lit(1)).alias("month_start"),
            get_deal_count(year).alias("actual_deals"),
            get_deal_count(year - 1).alias("baseline_deals"),
            F.round(predict_trend(year) * observed / expected, 4).alias(
                "forecast_deals"
            ),
        )
    )


def _fit_linear_trend(totals: list[Column]) -> dict[str, Column]:
    """Fit yearly totals by weighted least squares; return next year's ``level`` and ``slope``."""
    years_ahead = np.arange(-len(totals), 0)
    sqrt_weights = np.sqrt(_YEARLY_DISCOUNT**-years_ahead)
    slope, level = np.polyfit(
        years_ahead, np.eye(len(totals)), 1, w=sqrt_weights
    ).tolist()
    return {
        name: sum(
            coef * total for coef, total in zip(coefficients, totals, strict=True)
        )
        for name, coefficients in (("level", level), ("slope", slope))
    }


def train_and_test(
    deals: DataFrame, store: Store, first_year: int, year: int
) -> DataFrame:
    """Publish ``forecasts`` for ``year``, with the model and baseline errors as ``metrics``."""

    def sum_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_deals"))).cast(
            "double"
        )

    with store.update() as version:
        forecasts = version.replace("forecasts", forecast_year(deals, first_year, year))
        metrics = forecasts.agg(
            F.count(F.lit(1)).alias("tested"),
            sum_absolute_error("forecast_deals").alias("model_error"),
            sum_absolute_error("baseline_deals").alias("baseline_error"),
        )
        report_metrics(version, metrics)
    return forecasts
