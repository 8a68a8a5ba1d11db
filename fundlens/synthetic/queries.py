"""Entry points that generate synthetic test data from the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.amounts import amount_styles
from fundlens.schema import DEAL_FIELDS
from fundlens.sources.csv import read_csv
from fundlens.sources.scratch import output_folder
from fundlens.sources.tables import read_table, read_text_table
from fundlens.synthetic import deals, defects
from fundlens.synthetic.defects import DEFAULT_RATES, DefectRates

SEED = 42


def _generate_slots(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return deals.generate_deal_slots(
        read_table(spark, data_dir, "company_roster"), seed
    )


def generate_deals(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one to three valid deals for each company in the roster."""
    return deals.generate_deals(read_table(spark, data_dir, "company_roster"), seed)


def draw_category(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample only the city, funding round and investor for each generated deal."""
    return deals.draw_categories(_generate_slots(spark, data_dir, seed), seed)


def draw_date(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample only the date for each generated deal."""
    return deals.draw_dates(_generate_slots(spark, data_dir, seed), seed)


def draw_amount(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample only the funding round and amount for each generated deal."""
    return deals.draw_amounts(draw_category(spark, data_dir, seed), seed).drop(
        "city", "investor"
    )


def generate_dirty_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a dirty CSV export for the roster and read it back."""
    output_dir = output_folder(spark, output, "dirty-csv")
    defects.generate_dirty_csv(
        read_table(spark, data_dir, "company_roster"), seed, output_dir
    )
    return read_csv(spark, output_dir)


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored amount in all four source formats."""
    styles = amount_styles(F.col("funding_amount"))
    return (
        read_text_table(spark, data_dir, "companies")
        .withColumns(styles)
        .select("id", *styles)
    )


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    rates: DefectRates = DEFAULT_RATES,
) -> DataFrame:
    """Return the stored deals with duplicates and blank, negative and zero amounts injected."""
    deals_df = read_text_table(spark, data_dir, "companies")
    formatted_df = deals_df.withColumn(
        "funding_amount", amount_styles(F.col("funding_amount"))["plain"]
    )
    dirty_df = defects.inject_defects(formatted_df, ["id"], seed, rates)
    return dirty_df.select("id", "copy_no", *DEAL_FIELDS, "defect")


def inject_blanks(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the stored deals with only blank amounts injected."""
    rates = replace(DEFAULT_RATES, copy=0, negative=0, zero=0)
    return inject_defects(spark, data_dir, seed, rates)


def inject_duplicates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the stored deals with only duplicates injected."""
    rates = replace(DEFAULT_RATES, blank=0, negative=0, zero=0)
    return inject_defects(spark, data_dir, seed, rates)


def inject_invalid_amounts(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the stored deals with only negative and zero amounts injected."""
    return inject_defects(
        spark, data_dir, seed, replace(DEFAULT_RATES, blank=0, copy=0)
    )


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each stored deal's position in a reproducible random order."""
    deals_df = read_table(spark, data_dir, "companies").select(
        "id", "company_name", "funding_amount"
    )
    shuffled_df = defects.shuffle_rows(deals_df, ["id"], seed)
    return shuffled_df.select("id", "position", "company_name", "funding_amount")
