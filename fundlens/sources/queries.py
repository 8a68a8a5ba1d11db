"""Ingestion and export jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.sources import csv, deliveries
from fundlens.sources.scratch import output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tables of delivered files and their lines."""
    return read_table(spark, data_dir, "deal_files"), read_text_table(
        spark, data_dir, "deal_lines"
    )


def extract_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the raw deals from all delivered files and quarantine malformed lines."""
    store = Store(spark, output_folder(spark, output, "extract"))
    accepted_df = deliveries.extract_deliveries(
        *read_deliveries(spark, data_dir), store
    )
    return accepted_df.drop("extra_fields")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's columns and line counts by parse outcome."""
    return deliveries.profile_files(*read_deliveries(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered file's header has the required columns."""
    return deliveries.check_headers(read_table(spark, data_dir, "deal_files"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file and would load its deals again."""
    return deliveries.find_duplicate_files(*read_deliveries(spark, data_dir))


def csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored deals as CSV and read the export back."""
    location = output_folder(spark, output, "export")
    csv.export_deals(read_text_table(spark, data_dir, "companies"), location)
    return csv.read_csv(spark, location)


def raw_csv_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the raw deals through CSV, preserving whitespace, quotes and line breaks."""
    location = output_folder(spark, output, "raw-csv")
    csv.write_csv(read_text_table(spark, data_dir, "raw_deals"), location)
    return csv.read_csv(spark, location)
