"""Tests for warehouse loads, merges and layout, covering table contents and file rewrites."""

from collections import Counter
from datetime import date, timedelta

import pytest

from fundlens.cleaning.queries import clean_deals
from fundlens.schema import CLEAN_COLUMNS, FEED_SCHEMA
from fundlens.sources.tables import read_table
from fundlens.warehouse import changes, declared, layout, merging, queries
from fundlens.warehouse.snapshots import Warehouse
from tests.comparison import assert_rows, collect_rows
from tests.samples import NOON, message, make_stored_deals, table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_load_overwrites_snapshot_and_appends_to_history(spark, warehouse):
    assert warehouse.snapshot().count() == warehouse.history().count() == 0
    warehouse.load(make_stored_deals(spark, {}, {}), NOON)
    warehouse.load(make_stored_deals(spark).drop("id"), NOON + timedelta(days=1))
    naive_noon = NOON.replace(tzinfo=None)
    assert_rows(
        warehouse.history(),
        [(1, naive_noon, 2), (2, naive_noon + timedelta(days=1), 0)],
    )
    assert (
        warehouse.snapshot().count() == 0 and "id" not in warehouse.snapshot().columns
    )
    assert_rows(warehouse.sql("SELECT sum(rows_loaded) FROM load_runs"), [(2,)])


def test_declared_load_splits_input_into_loaded_and_rejected_rows(
    spark, awkward_dir, warehouse
):
    loaded_df = queries.load_declared_table(spark, awkward_dir, warehouse.path)
    rejected_df = warehouse.read(declared.REJECTED_TABLE)
    assert sorted(row.id for row in loaded_df.collect()) == list(
        range(1, loaded_df.count() + 1)
    )
    assert loaded_df.filter("company_name IS NULL").isEmpty()
    assert_rows(
        rejected_df.select("broken_rule").distinct(), [("company_name NOT NULL",)]
    )
    combined_df = loaded_df.select(*CLEAN_COLUMNS).union(
        rejected_df.select(*CLEAN_COLUMNS)
    )
    assert_rows(combined_df, collect_rows(clean_deals(spark, awkward_dir)))


def test_merge_inserts_new_deals_with_sequential_ids(spark, small_dir):
    existing_rows = collect_rows(
        read_table(spark, small_dir, "companies").select("id", *CLEAN_COLUMNS)
    )
    new_deals = set(collect_rows(clean_deals(spark, small_dir))) - {
        row[1:] for row in existing_rows
    }
    merged_rows = collect_rows(queries.merge_new_deals(spark, small_dir))
    inserted_rows = [row for row in merged_rows if row[-1]]
    first_id = max(existing_rows)[0] + 1
    assert Counter(row[:-1] for row in merged_rows if not row[-1]) == Counter(
        existing_rows
    )
    assert {row[1:-1] for row in inserted_rows} == new_deals
    assert sorted(row[0] for row in inserted_rows) == list(
        range(first_id, first_id + len(new_deals))
    )


def test_repeated_merge_writes_no_files(spark, warehouse):
    deals_df = make_stored_deals(spark, {}, {}, {"city": None})
    assert merging.insert_new_deals(warehouse, deals_df) == range(1, 3)
    original_files = warehouse.snapshot().inputFiles()
    assert not merging.insert_new_deals(warehouse, deals_df)
    assert warehouse.snapshot().inputFiles() == original_files


def test_late_arriving_feed_does_not_overwrite_newer_changes(spark, warehouse):
    warehouse.adopt(make_stored_deals(spark, {}, {}, {}))
    invalid_messages = [
        message(8, None),
        message(9, 3, "ping"),
        message(10, 3, funding_amount="0"),
    ]
    newer_feed = [
        message(1, 1, "withdraw", 10),
        message(2, 2, "amend", 10, city=None),
        *invalid_messages,
    ]
    older_feed = [
        message(3, 1, "new", 5),
        message(4, 2, "amend", 5),
        message(5, 4),
        *invalid_messages,
    ]
    applied_counts = [
        changes.apply_feed(warehouse, table(spark, FEED_SCHEMA, feed))
        for feed in (newer_feed, older_feed, newer_feed)
    ]
    assert applied_counts == [2, 1, 0]
    assert_rows(
        warehouse.snapshot().select("id", "city", "message_id"),
        [(2, None, 2), (3, "Nilgaon", None), (4, "Nilgaon", 5)],
    )
    assert_rows(
        warehouse.read(changes.QUARANTINE_TABLE).select("message_id", "reason"),
        [(8, "no_deal_id"), (9, "unknown_change_type"), (10, "invalid_amount")],
    )


def test_feed_can_be_reapplied_after_snapshot_overwrite(spark, warehouse):
    feed_df = table(spark, FEED_SCHEMA, [message(1, 1, "withdraw")])
    for _ in range(2):
        warehouse.load(make_stored_deals(spark, {}, {}))
        changes.apply_feed(warehouse, feed_df)
        assert_rows(warehouse.snapshot().select("id"), [(2,)])


@pytest.mark.parametrize("replacements", [0, 2])
def test_reload_year_does_not_rewrite_other_partitions(spark, warehouse, replacements):
    deal_2023 = {"date": date(2023, 1, 1)}
    layout.store_clustered(
        warehouse, make_stored_deals(spark, {}, deal_2023, {"date": None})
    )
    other_partition_files = {
        file for file in warehouse.snapshot().inputFiles() if "year=2023" not in file
    }
    for _ in range(2):
        layout.reload_year(
            warehouse, make_stored_deals(spark, {}, *[deal_2023] * replacements), 2023
        )
    snapshot_df = warehouse.snapshot()
    assert len(other_partition_files) == 2 and other_partition_files <= set(
        snapshot_df.inputFiles()
    )
    assert_rows(
        snapshot_df.select("year"), [(2021,), (None,), *[(2023,)] * replacements]
    )
