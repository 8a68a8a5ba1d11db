"""Tests for table maintenance across multiple jobs. Deals and malformed files are synthetic."""

import pytest
from pyspark.sql import functions as F
from fundlens.functions.amounts import parse_scaled_amount
from fundlens.operators.ordering import number_rows
from fundlens.plans.landing import land_csv
from fundlens.schema import CLEAN_COLUMNS, FEED_SCHEMA
from fundlens.warehouse.changes import apply_feed
from fundlens.warehouse.declared import REJECTED_TABLE, load_declared
from fundlens.warehouse.merging import insert_new_deals
from fundlens.warehouse.snapshots import Warehouse
from tests.comparison import assert_rows
from tests.samples import message, make_stored_deals, table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_parses_amounts_with_units_and_currency_codes(spark):
    valid_amounts = {
        "$5.2M": 5.2e6,
        "₹3.10 Cr": 3.1e7,
        "inr 4.35 LAKH": 435000.0,
        "USD 1,200.": 1200.0,
    }
    invalid_amounts = [
        None,
        "",
        "M",
        "€5",
        "1-2",
        "$0.0M",
        "1.2.3K",
        "5KM",
        "9" * 400,
        "5\u212a",
    ]
    df = table(
        spark, "text string", [(text,) for text in [*valid_amounts, *invalid_amounts]]
    )
    actual = dict(df.select("text", parse_scaled_amount(F.col("text"))).collect())
    assert actual == valid_amounts | dict.fromkeys(invalid_amounts)


def test_declared_table_preserves_ids_and_constraints_after_feed_and_merge(
    spark, warehouse
):
    rows = [{"id": 5}, {"id": 9}, {"id": None}, {"id": 7}, {"id": 7, "city": "Ilavur"}]
    expected_dtypes = load_declared(warehouse, make_stored_deals(spark, *rows)).dtypes
    messages = [message(1, 9, "withdraw"), message(2, 20, company_name=" ")]
    incoming_df = make_stored_deals(
        spark, {}, {"company_name": "Zed"}, {"company_name": None}
    )

    for new_ids in (range(21, 22), range(0)):
        apply_feed(warehouse, table(spark, FEED_SCHEMA, messages))
        assert insert_new_deals(warehouse, incoming_df) == new_ids
        assert warehouse.snapshot().dtypes == expected_dtypes
        assert_rows(
            warehouse.snapshot().select("id", "company_name"),
            [(5, "Acme"), (21, "Zed")],
        )
    assert_rows(
        warehouse.read("unusable_messages").select("reason"), [("no_company_name",)]
    )
    violated_rules = ["id NOT NULL", "id UNIQUE", "id UNIQUE", "company_name NOT NULL"]
    assert_rows(
        warehouse.read(REJECTED_TABLE).select("broken_rule"),
        [(rule,) for rule in violated_rules],
    )


def test_undeclared_table_supports_merge_after_feed(spark, warehouse):
    warehouse.adopt(make_stored_deals(spark, {}))
    apply_feed(warehouse, table(spark, FEED_SCHEMA, [message(8, 2)]))
    insert_new_deals(warehouse, make_stored_deals(spark, {"company_name": "Zed"}))
    assert_rows(
        warehouse.snapshot().select("id", "message_id"), [(1, None), (2, 8), (3, None)]
    )


def test_merge_deduplicates_and_assigns_ids_in_single_shuffle(
    spark, warehouse, written_plans
):
    warehouse.adopt(make_stored_deals(spark, {}))
    new_deals = [{"company_name": f"Firm {i}", "city": None} for i in range(40)]
    assert insert_new_deals(
        warehouse, make_stored_deals(spark, {}, *new_deals, *new_deals)
    ) == range(2, 42)
    shuffles = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if " Exchange" in line
    ]
    assert shuffles and not any("company_name" in line for line in shuffles)
    expected_df = number_rows(
        make_stored_deals(spark, *new_deals).select(*CLEAN_COLUMNS), "id", first=2
    )
    inserted_df = warehouse.snapshot().filter("id > 1").select(*expected_df.columns)
    assert sorted(inserted_df.collect()) == sorted(expected_df.collect())


def test_catalog_tables_reflect_loads_from_later_jobs(spark, warehouse):
    warehouse.load(make_stored_deals(spark, {}))
    warehouse.publish_as({"companies": "followed_deals", "load_runs": "followed_loads"})
    Warehouse(spark, warehouse.path).load(
        table(spark, "company_name string", [("Zed",)])
    )
    reader_session = spark.newSession()
    assert_rows(reader_session.table("followed_deals"), [("Zed",)])
    assert reader_session.table("followed_loads").count() == 2


def test_truncated_source_reports_error_and_preserves_landing_table(
    warehouse, tmp_path
):
    valid_csv = '\r\n,city,city\r\n0, 5" Disk,N/A\r\n'
    (tmp_path / "whole.csv").write_text(valid_csv)
    (tmp_path / "cut.csv").write_text(valid_csv + '1,Ilavur,"Or')

    profile_df = land_csv(str(tmp_path / "whole.csv"), warehouse, "landed")
    expected_profile = [(0, "Unnamed: 0", 0), (1, "city", 0), (2, "city.1", 1)]
    assert_rows(profile_df.select("position", "column_name", "nulls"), expected_profile)
    (result,) = land_csv(str(tmp_path / "cut.csv"), warehouse, "landed").collect()
    assert result.status == "error" and "unclosed quote" in result.message
    assert_rows(warehouse.read("landed"), [("0", ' 5" Disk', None)])


def test_truncated_source_is_rejected_before_any_write(
    warehouse, tmp_path, written_plans
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "1.csv").write_text("name,city\n" + "Acme,Ilavur\n" * 100)
    (source_dir / "2.csv").write_text('name,city\nZed,"Or')

    (result,) = land_csv(str(source_dir), warehouse, "landed").collect()
    assert result.status == "error" and 'unclosed quote in: Zed,"Or' in result.message
    assert written_plans == []
    assert not (tmp_path / "warehouse" / "landed").exists()
