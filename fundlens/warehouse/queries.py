"""Warehouse jobs that run on the tables in a data directory.

The input tables are never modified. Each job initialises a warehouse at ``output`` from them and
returns the result as read back from that warehouse.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.analytics.insights import sector_funding
from fundlens.cleaning.queries import clean_deals
from fundlens.cleaning.recipe import get_valid_rows
from fundlens.functions import money
from fundlens.functions.columns import present
from fundlens.operators.ordering import number_rows
from fundlens.schema import CLEAN_COLUMNS, CLEAN_DEAL_SCHEMA
from fundlens.sources.scratch import materialise, output_folder
from fundlens.sources.tables import empty_table, read_table, read_text_table, table_path
from fundlens.warehouse import changes, declared, layout, merging
from fundlens.warehouse.snapshots import Warehouse

LOAD_TIMES = (
    datetime(2025, 2, 1, tzinfo=timezone.utc),
    datetime(2025, 2, 2, tzinfo=timezone.utc),
)
MID_JANUARY = datetime(2025, 1, 15, tzinfo=timezone.utc)

FUNDING_PER_COUNTRY = """
    SELECT country,
           count(*) AS deals,
           count(DISTINCT company_name) AS funded_companies,
           sum(funding_amount) AS total_funding,
           min(date) AS first_date,
           max(date) AS last_date
    FROM companies
    GROUP BY country
"""

LOOKUPS = {
    "year": {"year": 2021},
    "sector": {"sector": "Cold Chain"},
    "round": {"round": "Series A"},
    "all_three": {"year": 2021, "sector": "Cold Chain", "round": "Series A"},
    "undated": {"year": None},
}


def _create_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output_folder(spark, output, "warehouse"))


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Warehouse:
    """Create a warehouse from the stored deals and load history in ``data_dir``."""
    warehouse = _create_warehouse(spark, output)
    warehouse.adopt_in_place(
        table_path(data_dir, "companies"), table_path(data_dir, "load_runs")
    )
    return warehouse


def _create_warehouse_from_snapshot(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    warehouse = _create_warehouse(spark, output)
    warehouse.adopt(read_table(spark, data_dir, "companies"))
    return warehouse


def replace_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored deals with the export's clean deals, and return the new snapshot."""
    warehouse = bootstrap_warehouse(spark, data_dir, output)
    warehouse.load(clean_deals(spark, data_dir))
    return warehouse.snapshot()


def load_snapshot_and_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the clean deals on two dates, and return the history with each snapshot's row count."""
    warehouse = bootstrap_warehouse(spark, data_dir, output)
    deals_df = materialise(clean_deals(spark, data_dir))
    row_count_exprs = []
    for run_at in LOAD_TIMES:
        load = warehouse.load(deals_df, run_at)
        row_count_exprs.append(
            F.when(F.col("id") == load.run_id, warehouse.snapshot().count())
        )
    return warehouse.history().withColumn(
        "snapshot_rows", F.coalesce(*row_count_exprs).cast("long")
    )


def load_declared_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the clean deals into the declared table with dense ids, rejecting those with no name."""
    return declared.load_declared(
        _create_warehouse(spark, output), clean_deals(spark, data_dir)
    )


def declared_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean deals that the declared table would reject, with the violated constraint."""
    return declared.conform_to_schema(clean_deals(spark, data_dir)).filter(
        present("broken_rule")
    )


def numbered_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean deals with deterministic, consecutive ids starting at 1."""
    return number_rows(clean_deals(spark, data_dir), "id")


def stored_table_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = FUNDING_PER_COUNTRY,
) -> DataFrame:
    """Run a SQL query against ``companies``. The default query returns funding per country."""
    return _create_warehouse_from_snapshot(spark, data_dir, output).sql(query)


def clustered_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the deals clustered for lookups by year, sector and round, and return the table."""
    warehouse = _create_warehouse(spark, output)
    layout.store_clustered(warehouse, read_table(spark, data_dir, "companies"))
    return warehouse.snapshot()


def clustered_table_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five typical lookups on the clustered table; return one row per lookup and matching deal."""
    snapshot_df = clustered_snapshot(spark, data_dir, output)
    output_columns = ("id", "company_name", "sector", "round", "year", "funding_amount")
    result_dfs = (
        layout.look_up_deals(snapshot_df, filters).select(
            F.lit(name).alias("lookup"), *output_columns
        )
        for name, filters in LOOKUPS.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def reload_one_year(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2023
) -> DataFrame:
    """Overwrite one year's partition from the export, and return yearly totals for the table."""
    warehouse = _create_warehouse(spark, output)
    layout.store_clustered(
        warehouse, read_table(spark, data_dir, "companies").drop("id")
    )
    layout.reload_year(warehouse, clean_deals(spark, data_dir), year)
    by_year = warehouse.snapshot().groupBy("year")
    totals_df = by_year.agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_distinct("company_name").alias("funded_companies"),
        *money.partial_sums(F.col("funding_amount")),
    )
    return totals_df.withColumn("total_funding", money.total()).drop(
        *money.PARTIAL_SUM_COLUMNS
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals that reloading the export would add to or remove from the stored table."""
    export_df = get_valid_rows(read_text_table(spark, data_dir, "raw_deals"))
    return merging.diff_deals(read_table(spark, data_dir, "companies"), export_df)


def merge_new_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new deals twice to exercise idempotency, and flag the inserted rows."""
    warehouse = _create_warehouse_from_snapshot(spark, data_dir, output)
    deals_df = materialise(
        get_valid_rows(read_text_table(spark, data_dir, "raw_deals"))
    )
    new_ids = merging.insert_new_deals(warehouse, deals_df)
    merging.insert_new_deals(warehouse, deals_df)
    is_inserted = (F.col("id") >= new_ids.start) & (F.col("id") < new_ids.stop)
    return warehouse.snapshot().select(
        "id", *CLEAN_COLUMNS, is_inserted.alias("inserted")
    )


def upsert_feed_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed's new deals, amendments and withdrawals to the stored table.

    The updated table is written to the warehouse, where reapplying the same feed is a no-op.
    """
    warehouse = _create_warehouse(spark, output)
    warehouse.adopt_in_place(table_path(data_dir, "companies"))
    changes.apply_feed(warehouse, read_text_table(spark, data_dir, "deal_feed"))
    template_df = empty_table(
        spark, f"id bigint, {CLEAN_DEAL_SCHEMA}, message_id bigint"
    )
    return template_df.unionByName(warehouse.snapshot(), allowMissingColumns=True)


def deal_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each deal with its validity period (SCD Type 2)."""
    versions_df = changes.deal_versions(
        read_table(spark, data_dir, "companies"),
        read_text_table(spark, data_dir, "deal_feed"),
    )
    return _create_warehouse(spark, output).replace("deal_versions", versions_df)


def sector_funding_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = MID_JANUARY
) -> DataFrame:
    """Return funding per sector at a point in time in the feed, to reproduce a past report."""
    versions_df = changes.deal_versions(
        read_table(spark, data_dir, "companies"),
        read_text_table(spark, data_dir, "deal_feed"),
    )
    return sector_funding(changes.get_deals_as_of(versions_df, as_of))
