"""End-to-end tests for the CSV-to-warehouse batch job, using synthetic deals."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundlens.analytics.insights import sector_funding
from fundlens.plans.etl import ERROR, SUCCESS, RunOptions, run_etl
from fundlens.schema import FEED_SCHEMA
from fundlens.warehouse.changes import apply_feed
from fundlens.warehouse.merging import insert_new_deals
from fundlens.warehouse.snapshots import Warehouse
from tests.comparison import assert_rows
from tests.samples import HEADER, message, make_stored_deals, table

EXPORT = f"""{HEADER},notes
acme,retail,Nilgaon,"$1,000.50",pre-series a,KLQ Capital,2021-03-04,Oria,"two
lines"
ACME ,Retail,Nilgaon,₹1000.5,Pre-Series A,KLQ Capital,2021-3-4,Oria,"two
lines"
Zed,NA,Ilavur,2e6,Seed,Kite VC,soon,Oria, by eMail
Nil,Retail,Ilavur,,Seed,Kite VC,2022-01-01,Oria,x
Nil,Retail,Ilavur,-5,Seed,Kite VC,2022-01-01,Oria,x
"""


@pytest.fixture
def source(tmp_path) -> str:
    path = tmp_path / "export.csv"
    path.write_text(EXPORT, encoding="utf-8")
    return str(path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_run_cleans_audits_loads_and_computes_insights(
    spark, source, warehouse, tmp_path
):
    result = run_etl(spark, source, warehouse.path)
    assert (result.status, result.run_id) == (SUCCESS, 1)
    assert result.funnel == {
        "rows_in": 5,
        "duplicates_removed": 1,
        "null_amounts": 1,
        "invalid_amounts": 1,
        "rows_out": 2,
    }
    stored_df = warehouse.snapshot().select("company_name", "round", "notes")
    assert_rows(
        stored_df, [("Acme", "Pre-Series A", "two\nlines"), ("Zed", "Seed", "by eMail")]
    )
    assert_rows(warehouse.history().select("id", "rows_loaded"), [(1, 2)])
    expected_sectors = [(None, 1, 2e6, 2e6), ("Retail", 1, 1000.5, 1000.5)]
    assert_rows(warehouse.read("sector_funding"), expected_sectors)
    assert list(result.answer_rows.values()) == [2, 2, 1, 2, 2, 2]
    report = json.loads((tmp_path / "warehouse" / "quality_report.json").read_text())
    assert (report["quality_score"], report["status"]) == (96, "WARN")
    assert report["missing_values"]["notes"] == 0


def test_failed_runs_leave_warehouse_unchanged_and_need_no_cleanup(
    spark, source, warehouse, tmp_path
):
    run_etl(spark, source, warehouse.path)
    report_path = tmp_path / "warehouse" / "quality_report.json"
    initial_state = warehouse.snapshot().inputFiles(), report_path.read_text()
    (tmp_path / "other.csv").write_text("name,amount\nAcme,1\n")
    lines = [
        HEADER,
        *(f"Firm {n},Retail,Ilavur,5,Seed,Kite VC,2022-01-01,Oria" for n in range(99)),
    ]
    lines[11] = lines[11].replace("Oria", '"Oria')
    (tmp_path / "open.csv").write_text("\n".join(lines))
    fail_on_zed = F.assert_true(F.col("company_name") != "Zed", "disk full").isNull()

    failure_cases = {
        "no CSV source": (str(tmp_path / "absent.csv"), None),
        "lacks the required columns": (str(tmp_path / "other.csv"), None),
        "unclosed quote": (str(tmp_path / "open.csv"), None),
        "disk full": (
            source,
            RunOptions(before_load=lambda df: df.filter(fail_on_zed)),
        ),
    }
    for expected_error, (source_path, options) in failure_cases.items():
        result = run_etl(spark, source_path, warehouse.path, options)
        assert result.status == ERROR and expected_error in result.message
        assert (
            warehouse.snapshot().inputFiles(),
            report_path.read_text(),
        ) == initial_state

    assert run_etl(spark, source, warehouse.path).run_id == 2
    assert (warehouse.snapshot().count(), warehouse.history().count()) == (2, 2)


def test_run_infers_date_format_and_clusters_snapshot(spark, warehouse, tmp_path):
    date_strings = ["03/04/2020", "25/12/2021", "2020-01-01"]
    lines = (
        f"Acme,Retail,Nilgaon,5,Seed,Kite VC,{date_str},Oria"
        for date_str in date_strings
    )
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    options = RunOptions(infer_date_format=True, clustered=True)

    result = run_etl(spark, str(tmp_path / "export.csv"), warehouse.path, options)
    assert (result.status, result.funnel["rows_out"]) == (SUCCESS, 3)
    snapshot_df = warehouse.snapshot()
    assert_rows(
        snapshot_df.select("date"),
        [(date(2020, 4, 3),), (date(2021, 12, 25),), (None,)],
    )
    assert sum("/year=2021/" in file for file in snapshot_df.inputFiles()) == 1
    warehouse.register("companies", "current_deals")
    assert spark.table("current_deals").dtypes == snapshot_df.dtypes
    assert_rows(
        spark.newSession().table("current_deals"), map(tuple, snapshot_df.collect())
    )


def test_report_timestamp_matches_load_history(spark, source, warehouse):
    report_timestamp = (
        run_etl(spark, source, warehouse.path).report.first().run_timestamp
    )
    assert (
        abs(warehouse.history().first().run_at - report_timestamp).total_seconds()
        < 0.001
    )


@pytest.mark.parametrize("step", ["store.Version.append", "files.Location.rename_to"])
def test_late_stage_failure_preserves_previous_report(
    spark, source, tmp_path, monkeypatch, step
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    report_path = tmp_path / "quality_report.json"
    report_path.write_text("earlier")
    monkeypatch.setattr(f"fundlens.sources.{step}", raise_disk_full)
    assert "disk full" in run_etl(spark, source, str(tmp_path)).message
    assert report_path.read_text() == "earlier"


def test_declarative_load_supports_later_inserts_and_updates(spark, source, warehouse):
    result = run_etl(spark, source, warehouse.path, RunOptions(declared=True))
    assert (result.message, warehouse.read("refused_deals").count()) == (None, 0)
    assert insert_new_deals(
        warehouse, make_stored_deals(spark, {"sector": "Toys"})
    ) == range(3, 4)
    zed_id = warehouse.snapshot().filter("company_name = 'Zed'").first().id
    assert (
        apply_feed(warehouse, table(spark, FEED_SCHEMA, [message(1, zed_id, "amend")]))
        == 1
    )
    expected = [("Retail", 2, 2000.5, 1000.25), ("Toys", 1, 1000.0, 1000.0)]
    assert_rows(sector_funding(warehouse.snapshot()), expected)
