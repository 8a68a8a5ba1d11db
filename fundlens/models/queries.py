"""Jobs that train and evaluate the models on the deals stored in a data directory.

Each job publishes its model and evaluation results to a store at ``output``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.queries import drop_duplicates
from fundlens.functions.columns import present
from fundlens.models import (
    deal_size,
    follow_on,
    forecasts,
    recommendations,
    sectors,
    segments,
)
from fundlens.sources.scratch import zstd_compression, materialise, output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table

FIRST_YEAR = 2018
TEST_FROM = date(2024, 1, 1)

# A company's follow-on label is only known two years after its first funding.
FOLLOW_ON_TEST_FROM = date(2021, 1, 1)
FOLLOW_ON_KNOWN_BEFORE = date(2023, 1, 1)


def _load_deals_and_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, Store]:
    store = Store(spark, output_folder(spark, output, "model"))
    return read_table(spark, data_dir, "companies"), store


def predict_deal_amount(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the amount of each deal from 2024 onwards, training on earlier deals."""
    predictions = deal_size.train_and_test(
        *_load_deals_and_store(spark, data_dir, output), TEST_FROM
    )
    return predictions.select("id", "round", "funding_amount", "predicted_amount")


def estimate_undisclosed_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate amounts for the exported deals that cleaning drops for having no amount."""
    named_deals = materialise(drop_duplicates(spark, data_dir)).filter(
        present("company_name")
    )
    store = Store(spark, output_folder(spark, output, "model"))
    return deal_size.estimate_undisclosed(named_deals, store, TEST_FROM)


def predict_missing_sector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the sector of each deal with no sector, no date, or a date from 2024 onwards."""
    predictions = sectors.train_and_test(
        *_load_deals_and_store(spark, data_dir, output), TEST_FROM
    )
    return predictions.select("id", "sector", "predicted_sector", "confidence")


def predict_follow_on(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the two-year follow-on probability for each company first funded since 2021."""
    deals, store = _load_deals_and_store(spark, data_dir, output)
    return follow_on.train_and_test(
        deals, store, FOLLOW_ON_TEST_FROM, FOLLOW_ON_KNOWN_BEFORE
    )


def investor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster investors into five segments by activity, ticket size and share of seed rounds."""
    return segments.segment_investors(*_load_deals_and_store(spark, data_dir, output))


def recommend_investors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five new investors for each company, based on investments before 2024."""
    with zstd_compression(spark):
        return recommendations.train_and_test(
            *_load_deals_and_store(spark, data_dir, output), TEST_FROM
        )


def forecast_monthly_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each sector's monthly deal count for 2024 from the previous six years."""
    deals, store = _load_deals_and_store(spark, data_dir, output)
    return forecasts.train_and_test(deals, store, FIRST_YEAR, TEST_FROM.year)
