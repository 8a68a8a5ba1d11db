"""Data cleaning queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning import recipe, spellings, steps
from fundlens.functions.dates import DATE_FORMATS
from fundlens.sources.scratch import output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table


def _read_raw_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "raw_deals")


def _read_message_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "deal_feed")
    return feed.select("message_id", "provider", "date").distinct()


def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export into deduplicated, typed deals with normalised text and positive amounts."""
    return recipe.clean(_read_raw_deals(spark, data_dir))


def clean_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with the export's rules, preserving deal ID, change type and provider."""
    feed = read_text_table(spark, data_dir, "deal_feed")
    return recipe.clean(feed.drop("message_id", "sent_at", "received_at"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's input rows, rows dropped at each cleaning step and output rows."""
    return recipe.funnel(_read_raw_deals(spark, data_dir))


def text_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how null conversion, trimming and title-casing change each export string column."""
    return spellings.audit_text_cleanup(_read_raw_deals(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct amount string in the export with its parsed value and validity."""
    return spellings.profile_amounts(read_table(spark, data_dir, "raw_deals"))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the export with its format and parsed date."""
    return spellings.profile_dates(read_table(spark, data_dir, "raw_deals"))


def infer_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed provider's date format by voting, with one vote per message."""
    formats = spellings.infer_date_format_by_group(
        _read_message_dates(spark, data_dir), by=["provider"]
    )
    return formats.withColumnRenamed("n_rows", "messages")


def dates_by_provider_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message's date with its provider's format to avoid swapping day and month."""
    return spellings.parse_dates_by_group_format(
        _read_message_dates(spark, data_dir), by=["provider"]
    )


def null_missing_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null markers in the export with nulls, leaving other values unchanged."""
    return steps.null_missing_words(read_table(spark, data_dir, "raw_deals"))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace in the export, making no other changes."""
    return steps.strip_text(read_table(spark, data_dir, "raw_deals"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the trimmed export with nulls."""
    return steps.null_empty_text(trim_strings(spark, data_dir))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's amounts as numbers. Unparseable values become null."""
    return steps.type_amounts(read_table(spark, data_dir, "raw_deals"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trimmed export's dates using all supported formats."""
    return steps.type_dates(trim_strings(spark, data_dir), tuple(DATE_FORMATS))


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's dates and add a ``year`` column."""
    return steps.add_year(parse_date(spark, data_dir))


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every parseable date in the trimmed export as YYYY-MM-DD."""
    return steps.dates_as_text(parse_date(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export's company, sector, city, round and country to title case."""
    return steps.title_case_names(_read_raw_deals(spark, data_dir))


def normalised_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the export without dropping any rows."""
    return recipe.normalise(_read_raw_deals(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the normalised export without filtering on amount."""
    return normalised_deals(spark, data_dir).distinct()


def drop_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised export rows with a non-null amount, including duplicates."""
    return steps.drop_null_amounts(normalised_deals(spark, data_dir))


def keep_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised export rows with a positive amount, including duplicates."""
    return steps.keep_positive_amounts(normalised_deals(spark, data_dir))
