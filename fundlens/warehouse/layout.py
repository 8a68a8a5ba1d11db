"""Partitioning and clustering for fast lookups by year, sector and round without indexes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.warehouse.snapshots import SNAPSHOT_TABLE, Warehouse

PARTITION_COLUMN = "year"
LOOKUP_COLUMNS = (PARTITION_COLUMN, "sector", "round")


def clustered(deals_df: DataFrame) -> DataFrame:
    """Cluster deals by year, sector and round before writing.

    Rebalancing splits skewed partitions that are too large for one task and coalesces small ones.
    """
    return deals_df.hint("rebalance", *LOOKUP_COLUMNS).sortWithinPartitions(
        *LOOKUP_COLUMNS
    )


def store_clustered(warehouse: Warehouse, deals_df: DataFrame) -> None:
    """Store ``deals_df`` as a clustered snapshot, partitioned by year.

    A lookup by year is pruned to one partition. Lookups by sector or round use Parquet statistics
    to skip row groups and pages.
    """
    warehouse.adopt(clustered(deals_df), partition_by=PARTITION_COLUMN)


def look_up_deals(snapshot_df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the deals that match every column value in ``filters``. ``None`` matches nulls."""
    for name, value in filters.items():
        snapshot_df = snapshot_df.filter(
            F.col(name).isNull() if value is None else F.col(name) == value
        )
    return snapshot_df


def reload_year(warehouse: Warehouse, deals_df: DataFrame, year: int) -> None:
    """Overwrite a clustered snapshot's ``year`` partition, even if that year has no input rows.

    Other partitions are neither read nor rewritten.
    """
    with warehouse.update() as version:
        partition_df = clustered(look_up_deals(deals_df, {PARTITION_COLUMN: year}))
        version.replace_partition(SNAPSHOT_TABLE, year, partition_df)
