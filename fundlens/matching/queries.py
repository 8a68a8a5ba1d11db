"""Matching jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.recipe import CleaningRules, normalise
from fundlens.functions.dates import DATE_FORMATS
from fundlens.matching import names
from fundlens.matching.labels import find_spelling_variants
from fundlens.matching.linkage import link_reports
from fundlens.matching.near_duplicates import near_duplicates
from fundlens.sources.deliveries import accepted_rows, parse_lines
from fundlens.sources.queries import read_deliveries
from fundlens.sources.scratch import zstd_compression, output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table


def near_duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored deal pairs with the same company, investor and round, within 7 days and 1%."""
    return near_duplicates(read_table(spark, data_dir, "companies"))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stored company names that probably refer to the same company."""
    return names.find_similar_names(read_table(spark, data_dir, "companies"))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored company name with its canonical name and cluster totals."""
    return names.cluster_names(read_table(spark, data_dir, "companies"))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants of stored investors and rounds with their canonical forms."""
    return find_spelling_variants(read_table(spark, data_dir, "companies"))


def link_deal_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge reports from the export, the delivered files and the snapshot into one row per deal."""
    cleaning_rules = CleaningRules(date_formats=tuple(DATE_FORMATS))
    delivered = accepted_rows(parse_lines(*read_deliveries(spark, data_dir)))
    sources = {
        "export": normalise(
            read_text_table(spark, data_dir, "raw_deals"), cleaning_rules
        ),
        "file": normalise(delivered, cleaning_rules),
        "snapshot": read_table(spark, data_dir, "companies"),
    }
    with zstd_compression(spark):
        return link_reports(
            sources, Store(spark, output_folder(spark, output, "linkage"))
        )
