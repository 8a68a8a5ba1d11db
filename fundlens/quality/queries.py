"""Data quality jobs that run on the tables in a data directory.

The individual checks run on the export after normalisation but before any rows are dropped, so
invalid and duplicate rows are still present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.cleaning.queries import clean_deals, normalised_deals
from fundlens.cleaning.recipe import normalise
from fundlens.quality import anomalies, attributes, checks, profiles, report
from fundlens.quality.gate import gate_deliveries
from fundlens.quality.sampling import stratified_sample
from fundlens.sources.queries import read_deliveries
from fundlens.sources.scratch import materialise, output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the clean deals, save the nested JSON report, and return it flattened to rows."""
    path = f"{output_folder(spark, output, 'quality')}/{report.REPORT_FILE}"
    deals = materialise(clean_deals(spark, data_dir))
    report.save_report(report.build_report(deals, known_distinct=True), path)
    return report.flatten_report(report.load_report(spark, path))


def snapshot_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the stored deals, save the nested JSON report, and return it flattened to rows."""
    path = f"{output_folder(spark, output, 'quality')}/{report.REPORT_FILE}"
    deals = read_table(spark, data_dir, "companies").drop("id")
    report.save_report(report.build_report(deals), path)
    return report.flatten_report(report.load_report(spark, path))


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the export before and after cleaning drops invalid and duplicate rows."""
    return checks.audit_before_and_after(normalised_deals(spark, data_dir))


def quality_gate_by_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each delivered file, publish those that reach 80, and raise alerts for the rest."""
    store = Store(spark, output_folder(spark, output, "gate"))
    return gate_deliveries(*read_deliveries(spark, data_dir), store, threshold=80)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw export column: null count, distinct count, string lengths and mode."""
    return profiles.profile_columns(read_text_table(spark, data_dir, "raw_deals"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the stored deals and the cleaned export."""
    return profiles.compute_drift(
        read_table(spark, data_dir, "companies"), clean_deals(spark, data_dir)
    )


def currency_mix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's funding by source currency. Cleaning does not convert rupee amounts."""
    return profiles.currency_mix(read_text_table(spark, data_dir, "raw_deals"))


def amount_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored deals whose amount is outside the expected range for their round."""
    return anomalies.find_out_of_range(read_table(spark, data_dir, "companies"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely unit errors: stored deals far from the median for their round and year."""
    return anomalies.find_outliers(read_table(spark, data_dir, "companies"))


def unit_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored outliers that are off by a factor of 100 or 1,000, with corrected amounts."""
    return anomalies.find_unit_errors(read_table(spark, data_dir, "companies"))


def company_sector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies stored under multiple sectors, which splits their totals in the ranking."""
    return attributes.find_sector_conflicts(read_table(spark, data_dir, "companies"))


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored deal's sector, city and country, imputing nulls from the same company."""
    imputed = attributes.impute_attributes(read_table(spark, data_dir, "companies"))
    return imputed.select(
        "id", "company_name", *attributes.COMPANY_ATTRIBUTES, "filled"
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample up to 20 stored deals per sector and round for manual review."""
    sample = stratified_sample(
        read_table(spark, data_dir, "companies"), size=20, seed=42
    )
    return sample.select(
        "id", "sector", "round", "funding_amount", "stratum_rows", "weight"
    )


def _read_normalised_column(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    return normalise(read_text_table(spark, data_dir, "raw_deals").select(column_name))


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the export."""
    raw = read_table(spark, data_dir, "raw_deals")
    return raw.agg(F.count(F.lit(1)).alias("total_records"))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the normalised export."""
    deals = normalised_deals(spark, data_dir)
    null_counts = deals.agg(checks.nulls_by_column(deals.columns).alias("nulls"))
    return null_counts.select(F.explode("nulls").alias("column_name", "missing_values"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the normalised export, excluding first occurrences."""
    return checks.count_duplicates(normalised_deals(spark, data_dir))


def invalid_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows with a zero or negative amount."""
    return checks.count_issues(normalised_deals(spark, data_dir)).select(
        "invalid_funding"
    )


def negative_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows with a negative amount."""
    return checks.count_issues(normalised_deals(spark, data_dir)).select(
        "negative_funding"
    )


def zero_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows with an amount of exactly zero."""
    return checks.count_issues(normalised_deals(spark, data_dir)).select("zero_funding")


def date_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows with a missing or unparseable date."""
    dates = _read_normalised_column(spark, data_dir, "date")
    return dates.agg(F.count_if(F.col("date").isNull()).alias("date_nulls"))


def funding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean of the parseable amounts in the export."""
    return checks.amount_statistics(normalised_deals(spark, data_dir))


def funding_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of the parseable amounts in the export."""
    return checks.median_amount(
        materialise(_read_normalised_column(spark, data_dir, "funding_amount"))
    )


def records_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per sector, most frequent first."""
    return checks.count_records_by(
        _read_normalised_column(spark, data_dir, "sector"), "sector"
    )


def records_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per funding round, most frequent first."""
    return checks.count_records_by(
        _read_normalised_column(spark, data_dir, "round"), "round"
    )


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit counts, total issues, score and status of the export as delivered."""
    return checks.audit(normalised_deals(spark, data_dir))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit counts, total issues, score and status of the stored deals."""
    return checks.audit(read_table(spark, data_dir, "companies").drop("id"))
