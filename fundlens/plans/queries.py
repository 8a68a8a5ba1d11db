"""End-to-end jobs that run on the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.analytics.insights import sector_funding
from fundlens.cleaning.recipe import get_valid_rows
from fundlens.functions import money
from fundlens.operators.joins import cross_join_single_rows
from fundlens.plans.etl import SUCCESS, RunOptions, RunResult, run_etl
from fundlens.plans.repair import repair
from fundlens.quality.report import report_issue_count
from fundlens.sources.csv import export_deals, write_csv
from fundlens.sources.scratch import zstd_compression, output_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, read_text_table
from fundlens.warehouse.changes import apply_feed
from fundlens.warehouse.merging import insert_new_deals
from fundlens.warehouse.queries import bootstrap_warehouse
from fundlens.warehouse.snapshots import Warehouse

_FUNNEL_COUNTS = ("rows_in", "duplicates_removed", "null_amounts", "invalid_amounts")


def etl_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch ETL on the CSV export against the stored tables; return a one-row summary."""
    warehouse = bootstrap_warehouse(spark, data_dir, output)
    source = write_csv(
        read_text_table(spark, data_dir, "raw_deals"), f"{warehouse.path}/source"
    )
    result = run_etl(spark, source, warehouse.path)
    if result.status != SUCCESS:
        raise RuntimeError(result.message)
    return run_summary(result, warehouse)


def etl_incremental_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load an export with ids into a declared table, apply the change feed, merge a later export.

    Returns the funding per sector after each stage, with the table's row count and maximum id.
    """
    warehouse = Warehouse(spark, output_folder(spark, output, "warehouse"))
    source = export_deals(
        read_text_table(spark, data_dir, "companies"), f"{warehouse.path}/source"
    )
    with zstd_compression(spark):
        result = run_etl(spark, source, warehouse.path, RunOptions(declared=True))
        if result.status != SUCCESS:
            raise RuntimeError(result.message)
        stages = [_stage_summary("load", warehouse.snapshot())]
        apply_feed(warehouse, read_text_table(spark, data_dir, "deal_feed"))
        stages.append(_stage_summary("feed", warehouse.snapshot()))
        insert_new_deals(
            warehouse, get_valid_rows(read_text_table(spark, data_dir, "raw_deals"))
        )
        stages.append(_stage_summary("merge", warehouse.snapshot()))
    return reduce(DataFrame.unionByName, stages)


def _stage_summary(stage: str, snapshot: DataFrame) -> DataFrame:
    row_count, max_id = snapshot.agg(F.count(F.lit(1)), F.max("id")).first()
    return sector_funding(snapshot).select(
        F.lit(stage).alias("stage"),
        "*",
        F.lit(row_count).cast("long").alias("table_rows"),
        F.lit(max_id).cast("long").alias("last_id"),
    )


def repaired_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair spellings, missing values, placeholder dates and unit errors, and store the deals."""
    store = Store(spark, output_folder(spark, output, "repair"))
    return store.replace(
        "repaired_deals", repair(read_table(spark, data_dir, "companies"))
    )


def run_summary(result: RunResult, warehouse: Warehouse) -> DataFrame:
    """Summarise a successful run's funnel counts, snapshot and quality report in one row."""
    totals = warehouse.snapshot().agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        *money.partial_sums(F.col("funding_amount")),
    )
    quality = result.report.select(
        report_issue_count().alias("issues"), "quality_score", "status"
    )
    return cross_join_single_rows(totals, quality).select(
        F.lit(result.status).alias("status"),
        *(
            F.lit(result.funnel[name]).cast("long").alias(name)
            for name in _FUNNEL_COUNTS
        ),
        "rows_loaded",
        money.total_or_zero().alias("total_funding"),
        "issues",
        "quality_score",
        F.col("status").alias("quality_status"),
        F.lit(result.run_id).cast("long").alias("run_id"),
        F.lit(sum(result.answer_rows.values())).cast("long").alias("insight_rows"),
    )
