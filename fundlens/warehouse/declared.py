"""Load the declared table, enforcing column types, required values and a unique id.

Parquet enforces neither ``NOT NULL`` nor key constraints, so both are validated before writing. The
snapshot is marked as declared, so later feeds and merges enforce the same constraints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.functions.columns import present
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import number_rows
from fundlens.schema import CLEAN_COLUMNS, STORED_DEAL_SCHEMA
from fundlens.sources.scratch import materialise, materialise_with_count
from fundlens.sources.store import Version
from fundlens.warehouse.snapshots import LAST_ID_KEY, Load, Warehouse, get_max_id

NOT_NULL_COLUMNS = ("company_name", "funding_amount")
REJECTED_TABLE = "refused_deals"


def broken_rule(required_columns: Sequence[str] = NOT_NULL_COLUMNS) -> Column:
    """Return the first ``NOT NULL`` constraint that a row violates, or null if there is none."""
    return F.coalesce(
        *(F.when(~present(name), f"{name} NOT NULL") for name in required_columns)
    )


def conform_to_schema(deals_df: DataFrame) -> DataFrame:
    """Select and cast the declared columns in schema order, and add ``broken_rule``.

    ``id`` is included only if the input has it, in which case it must be a non-null integer.
    """
    id_columns = ["id"] if "id" in deals_df.columns else []
    fields = (
        f
        for f in StructType.fromDDL(STORED_DEAL_SCHEMA)
        if id_columns or f.name != "id"
    )
    typed_df = deals_df.select(
        *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields)
    )
    return typed_df.withColumn(
        "broken_rule", broken_rule([*NOT_NULL_COLUMNS, *id_columns])
    )


def validate_deals(deals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate deduplicated deals against the declared table; return the valid and rejected rows.

    Without an ``id`` column, valid deals are numbered from 1. Otherwise ids are preserved, and all
    rows with a duplicate id are rejected, because feed messages for that id would be ambiguous.
    """
    has_ids = "id" in deals_df.columns
    conformed_df = materialise(conform_to_schema(deals_df))
    valid_df, rejected_df = split_by_validity(
        _flag_duplicate_ids(conformed_df) if has_ids else conformed_df
    )
    return valid_df if has_ids else number_rows(valid_df, "id"), rejected_df


def split_by_validity(conformed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``conform_to_schema`` into valid and rejected rows."""
    is_rejected = present("broken_rule")
    return conformed_df.filter(~is_rejected).drop("broken_rule"), conformed_df.filter(
        is_rejected
    )


def mark_declared(load: Load, rejected_df: DataFrame) -> None:
    """Mark a load of validated deals as declared, and store ``rejected_df`` in the same version."""
    load.version.replace(REJECTED_TABLE, rejected_df)
    load.version.notes[LAST_ID_KEY] = get_max_id(load.snapshot)


def is_declared(version: Version) -> bool:
    """Return whether the snapshot was loaded as the declared table."""
    return LAST_ID_KEY in version.notes


def reserve_ids(version: Version, last_id: int) -> None:
    """Advance a declared table's high-water mark so that ids up to ``last_id`` are never reused."""
    version.notes[LAST_ID_KEY] = max(version.notes[LAST_ID_KEY], last_id)


def load_declared(warehouse: Warehouse, deals_df: DataFrame) -> DataFrame:
    """Load the deduplicated deals that pass ``validate_deals``, and return the table.

    Invalid rows don't fail the load. They go to ``refused_deals`` with the violated constraint.
    """
    valid_df, rejected_df = validate_deals(deals_df)
    with warehouse.loading(valid_df) as load:
        mark_declared(load, rejected_df)
    return warehouse.snapshot()


def _flag_duplicate_ids(conformed_df: DataFrame) -> DataFrame:
    valid_df, _ = split_by_validity(conformed_df)
    duplicate_ids_df, duplicate_count = materialise_with_count(
        valid_df.groupBy("id").count().filter("count > 1")
    )
    if not duplicate_count:
        return conformed_df
    joined_df = skew_join(
        conformed_df, duplicate_ids_df, ["id"], spread_by=CLEAN_COLUMNS, how="left"
    )
    violation = F.coalesce("broken_rule", F.when(present("count"), "id UNIQUE"))
    return materialise(
        joined_df.withColumn("broken_rule", violation).select(*conformed_df.columns)
    )
