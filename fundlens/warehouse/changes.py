"""Apply the provider change feed to the stored deals and build each deal's version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ordering import sequence_groups
from fundlens.schema import CLEAN_COLUMNS, FEED_SCHEMA, STORED_DEAL_SCHEMA
from fundlens.session import run_concurrently
from fundlens.sources.scratch import materialise, materialise_with_count
from fundlens.sources.store import Version
from fundlens.warehouse.declared import is_declared, reserve_ids
from fundlens.warehouse.feed import (
    MESSAGE_ORDER,
    changes,
    unusable_messages,
    get_latest_changes,
)
from fundlens.warehouse.snapshots import (
    APPLIED_MESSAGES_TABLE,
    SNAPSHOT_TABLE,
    Warehouse,
    get_max_id,
)

QUARANTINE_TABLE = "unusable_messages"
_APPLIED_SCHEMA = "deal_id bigint, sent_at timestamp, message_id bigint"


def apply_feed(warehouse: Warehouse, feed_df: DataFrame) -> int:
    """Apply the feed's upserts and deletes, and return the number of changes applied.

    Upserted rows carry the latest message's ``message_id``, and invalid messages are quarantined
    once. Applied messages are tracked, so replaying a feed is idempotent and a late-arriving older
    message cannot overwrite a deal or restore a deleted one.

    A declared table retains its schema and constraints: an upsert without a company name is
    invalid, and ids referenced by the feed are never assigned to other deals.
    """
    with warehouse.update() as version:
        applied_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _apply_latest_changes(version, feed_df),
            lambda: _quarantine_invalid_messages(version, feed_df),
        )
        if is_declared(version):
            reserve_ids(
                version, get_max_id(feed_df.select(F.col("deal_id").alias("id")))
            )
    return applied_count


def _apply_latest_changes(version: Version, feed_df: DataFrame) -> int:
    applied_df = version.read(APPLIED_MESSAGES_TABLE, _APPLIED_SCHEMA)
    valid_df = changes(feed_df, require_name=is_declared(version))
    latest_df, change_count = materialise_with_count(
        _filter_newer_changes(applied_df, get_latest_changes(valid_df))
    )
    if change_count:
        changes_df = latest_df.withColumnRenamed("deal_id", "id")
        unchanged_df = version.read(SNAPSHOT_TABLE, STORED_DEAL_SCHEMA).join(
            changes_df, "id", "anti"
        )
        upserts_df = changes_df.filter(~F.col("withdrawn")).select(
            "id", *CLEAN_COLUMNS, "message_id"
        )
        merged_df = upserts_df.unionByName(unchanged_df, allowMissingColumns=True)
        version.replace(
            SNAPSHOT_TABLE,
            (
                merged_df.select(*unchanged_df.columns)
                if is_declared(version)
                else merged_df
            ),
        )
        version.append(APPLIED_MESSAGES_TABLE, latest_df.select(*applied_df.columns))
    return change_count


def _quarantine_invalid_messages(version: Version, feed_df: DataFrame) -> None:
    quarantined_df = version.read(QUARANTINE_TABLE, FEED_SCHEMA)
    invalid_df = unusable_messages(feed_df, require_name=is_declared(version))
    version.append(
        QUARANTINE_TABLE, invalid_df.join(quarantined_df, "message_id", "anti")
    )


def _filter_newer_changes(applied_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    order_key = F.struct(*MESSAGE_ORDER)
    last_applied_df = applied_df.groupBy("deal_id").agg(
        F.max(order_key).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (order_key > F.col("applied"))
    return (
        latest_df.join(last_applied_df, "deal_id", "left")
        .filter(is_newer)
        .drop("applied")
    )


def deal_versions(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered deal versions with ``valid_from`` and ``valid_to``.

    A stored row is a deal's first version and has a null ``valid_from``. A withdrawal closes a
    version without opening a new one. Current versions have a null ``valid_to``.
    """
    initial_df = stored_df.select(
        F.col("id").alias("deal_id"), F.lit(False).alias("withdrawn"), *CLEAN_COLUMNS
    )
    events_df = materialise(changes(feed_df).distinct()).unionByName(
        initial_df, allowMissingColumns=True
    )
    is_version = ~F.col("withdrawn")
    sequenced_df = sequence_groups(
        events_df, "deal_id", MESSAGE_ORDER, counted=is_version, peek="sent_at"
    )
    return sequenced_df.filter(is_version).select(
        "deal_id",
        F.col("position").cast("int").alias("version"),
        "message_id",
        F.col("sent_at").alias("valid_from"),
        F.col("next_sent_at").alias("valid_to"),
        *CLEAN_COLUMNS,
    )


def get_deals_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the deals from the output of ``deal_versions``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(as_of))
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of))
    return versions_df.filter(has_started & not_expired).select(
        F.col("deal_id").alias("id"), *CLEAN_COLUMNS
    )
