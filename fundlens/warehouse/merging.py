"""Diff an export against the stored deals and insert new ones. Comparisons are null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ordering import (
    BUCKET,
    find_large_groups,
    row_number_in_bucket,
    with_bucket,
    with_global_row_number,
)
from fundlens.schema import CLEAN_COLUMNS, STORED_DEAL_SCHEMA
from fundlens.session import ROWS_PER_TASK, partitions_for_count
from fundlens.sources.scratch import materialise, materialise_with_count
from fundlens.sources.store import Version
from fundlens.warehouse import declared
from fundlens.warehouse.snapshots import (
    LAST_ID_KEY,
    SNAPSHOT_TABLE,
    Warehouse,
    get_max_id,
)


def diff_deals(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct deals found in only one input, with ``change`` as ``added`` or ``removed``.

    A single aggregation over the union replaces two anti-joins, and partial aggregation collapses
    heavily duplicated deals before the shuffle.
    """
    change = F.when(F.bool_and("is_new"), "added").when(~F.bool_or("is_new"), "removed")
    compared_df = (
        _union_with_source_flag(stored_df, incoming_df)
        .groupBy(*CLEAN_COLUMNS)
        .agg(change.alias("change"))
    )
    return compared_df.filter(F.col("change").isNotNull()).select(
        "change", *CLEAN_COLUMNS
    )


def insert_new_deals(warehouse: Warehouse, deals_df: DataFrame) -> range:
    """Append the deals that are not yet in the snapshot, and return their assigned ids.

    Existing rows keep their ids and files, and repeating a merge writes nothing. A declared table
    appends deals that violate its constraints to ``refused_deals``, and never reuses an id that it
    previously held or that a feed has referenced.
    """
    current_version = warehouse.current()
    stored_df = current_version.read(SNAPSHOT_TABLE, STORED_DEAL_SCHEMA)
    is_declared = declared.is_declared(current_version)
    first_id = (
        current_version.notes[LAST_ID_KEY] if is_declared else get_max_id(stored_df)
    ) + 1
    if is_declared:
        deals_df, rejected_df, rejected_count = _validate_incoming_deals(
            current_version, deals_df
        )
    else:
        deals_df = materialise(_union_with_source_flag(stored_df.limit(0), deals_df))
        rejected_df = None
        rejected_count = 0
    new_df, new_count = materialise_with_count(_find_new_deals(stored_df, deals_df))
    if new_count or rejected_count:
        with warehouse.update() as version:
            if new_count:
                numbered_df = with_global_row_number(
                    new_df, "id", F.col("place"), first_id
                ).drop("place")
                version.append(SNAPSHOT_TABLE, _align_columns(stored_df, numbered_df))
            if rejected_count:
                version.append(declared.REJECTED_TABLE, rejected_df)
            if is_declared:
                declared.reserve_ids(version, first_id + new_count - 1)
    return range(first_id, first_id + new_count)


def _union_with_source_flag(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return stored_df.select(*CLEAN_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        incoming_df.select(*CLEAN_COLUMNS, F.lit(True).alias("is_new"))
    )


def _find_new_deals(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct new deals, each with its ``BUCKET`` and row number in it (``place``).

    Identical deals share a bucket, so one shuffle covers both comparison and numbering. A separate
    deduplication shuffle is used only when a deal has too many duplicates for one task.
    """
    combined_df = _union_with_source_flag(stored_df, incoming_df)
    order_hash = F.xxhash64(*CLEAN_COLUMNS)
    num_partitions = partitions_for_count(combined_df.sparkSession, combined_df.count())
    bucketed_df = with_bucket(combined_df, order_hash, num_partitions)
    if find_large_groups(
        combined_df.select(order_hash.alias("deal")), "deal", ROWS_PER_TASK
    ).isEmpty():
        bucketed_df = bucketed_df.repartition(num_partitions, BUCKET)
    compared_df = bucketed_df.groupBy(BUCKET, *CLEAN_COLUMNS).agg(
        F.bool_and("is_new").alias("is_new")
    )
    row_number = row_number_in_bucket(order_hash, *CLEAN_COLUMNS).alias("place")
    return compared_df.filter("is_new").select(BUCKET, *CLEAN_COLUMNS, row_number)


def _validate_incoming_deals(
    version: Version, deals_df: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the deals valid for the declared table, the new rejects, and the new reject count."""
    valid_df, rejected_df = declared.split_by_validity(
        materialise(declared.conform_to_schema(deals_df.drop("id")))
    )
    existing_rejects_df = version.read(declared.REJECTED_TABLE)
    return valid_df, *materialise_with_count(
        _align_columns(existing_rejects_df, rejected_df).subtract(existing_rejects_df)
    )


def _align_columns(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Align ``source_df`` with the columns of ``target_df``, filling missing columns with null."""
    return target_df.limit(0).unionByName(source_df, allowMissingColumns=True)
