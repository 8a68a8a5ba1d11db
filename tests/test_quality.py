"""Tests for quality scores, the JSON report, the quality gate and audit sampling."""

import json
import math
from collections import Counter, defaultdict

import pytest

from fundlens.cleaning.recipe import normalise
from fundlens.quality import checks, queries, report
from fundlens.quality.gate import gate_deliveries
from fundlens.quality.sampling import stratified_sample
from fundlens.schema import CLEAN_COLUMNS, DELIVERED_LINE_SCHEMA
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows
from tests.samples import HEADER, NOON, SCHEMAS, raw_deals, read_rows, table


@pytest.mark.parametrize(
    ("changes", "verdict"),
    [
        ([], (0, 100, "PASS")),
        ([{}], (0, 100, "PASS")),
        ([{"date": "soon"}], (3, 97, "WARN")),
        ([{"city": None}] * 3, (5, 95, "WARN")),
        ([{"funding_amount": "-1"}] * 60, (119, 0, "WARN")),
    ],
)
def test_quality_score_deducts_one_point_per_issue(spark, changes, verdict):
    audited = checks.audit(normalise(raw_deals(spark, *changes)))
    assert_rows(audited.select("issues", "quality_score", "status"), [verdict])


def save_and_read_report(deals, path) -> dict:
    report.save_report(report.build_report(deals, NOON), str(path))
    return json.loads(path.read_text())


def test_report_is_saved_as_single_nested_json_file(spark, tmp_path):
    larger = {"funding_amount": "5813356.89", "sector": "toys"}
    raw = raw_deals(
        spark, {"funding_amount": "5430585"}, larger, larger, {"funding_amount": "0"}
    )
    saved = save_and_read_report(normalise(raw), tmp_path / "report.json")
    assert list(saved) == list(report.REPORT_FIELDS)
    assert saved == {
        "run_timestamp": "2025-01-14T12:00:00.000Z",
        "total_records": 4,
        "missing_values": dict.fromkeys(CLEAN_COLUMNS, 0),
        "duplicates": 1,
        "invalid_funding": 1,
        "negative_funding": 0,
        "zero_funding": 1,
        "date_nulls": 0,
        "schema_ok": True,
        "funding_stats": {
            "min": 0,
            "max": 5813356.89,
            "mean": 4264324.7,
            "median": 5621970.95,
        },
        "records_per_sector": {"Retail": 2, "Toys": 2},
        "records_per_round": {"Seed": 4},
        "quality_score": 98,
        "status": "WARN",
    }


def test_empty_report_overwrites_existing_file_and_preserves_nulls(spark, tmp_path):
    path = tmp_path / "report.json"
    save_and_read_report(normalise(raw_deals(spark, {})), path)
    saved = save_and_read_report(normalise(raw_deals(spark)).drop("company_name"), path)
    assert saved["funding_stats"] == dict.fromkeys(["min", "max", "mean", "median"])
    assert (saved["total_records"], saved["schema_ok"], saved["status"]) == (
        0,
        False,
        "PASS",
    )


def test_quality_gate_publishes_valid_files_and_alerts_on_failures(spark, tmp_path):
    files = table(
        spark, SCHEMAS["deal_files"], [(1, HEADER), (2, HEADER), (3, "funding_amount")]
    )
    valid = "A,B,C,5,Seed,V,2021-01-01,D"
    invalid_date = "A,B,C,5,Seed,V,soon,D"
    lines = [
        (1, 2, valid),
        (1, 3, valid),
        (2, 2, valid),
        (2, 3, invalid_date),
        (3, 2, "5"),
    ]
    store = Store(spark, str(tmp_path))
    gate_deliveries(
        files, table(spark, DELIVERED_LINE_SCHEMA, lines), store, threshold=98
    )
    assert_rows(store.read("deals").select("file_id", "funding_amount"), [(1, 5.0)])
    expected_alerts = [(2, 97, "score_below_threshold"), (3, 91, "missing_columns")]
    assert_rows(store.read("alerts"), expected_alerts)


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, medium_dir):
    strata = defaultdict(list)
    for deal in sorted(read_rows(medium_dir, "companies"), key=lambda deal: deal["id"]):
        strata[deal["sector"], deal["round"]].append(deal["id"])
    sample = queries.stratified_audit_sample(spark, medium_dir).collect()

    sizes = Counter((row.sector, row.round) for row in sample)
    assert sizes == {stratum: min(len(ids), 20) for stratum, ids in strata.items()}
    percent_ranks = []
    for row in sample:
        ids = strata[row.sector, row.round]
        assert (row.stratum_rows, row.weight) == (
            len(ids),
            len(ids) / min(len(ids), 20),
        )
        percent_ranks.append((ids.index(row.id) + 0.5) / len(ids))
    assert abs(sum(percent_ranks) / len(percent_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(percent_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    deals = read_table(spark, small_dir, "companies")
    sample = set(collect_rows(stratified_sample(deals)))
    assert sample == set(collect_rows(stratified_sample(deals.repartition(5))))
    assert sample != set(collect_rows(stratified_sample(deals, seed=1)))


def test_duplicate_check_filters_by_hash_then_compares_full_rows(spark):
    same_hash = [{"sector": None, "city": "Retail"}, {"city": None}]
    candidates = checks.find_duplicate_candidates(
        raw_deals(spark, {}, {}, {"city": "Ilavur"}, *same_hash)
    )
    assert_rows(
        candidates.select("city"), [("Nilgaon",), ("Nilgaon",), ("Retail",), (None,)]
    )
    assert_rows(checks.count_duplicates(candidates), [(1,)])
