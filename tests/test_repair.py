"""Test that the repair job fixes synthetic defects and leaves all other values unchanged."""

from datetime import date

from fundlens.plans.queries import repaired_snapshot
from fundlens.plans.repair import repair
from fundlens.schema import DEAL_FIELDS
from tests.comparison import assert_rows
from tests.samples import read_rows, make_stored_deals

DEFAULT_FIELDS = {"company_name": "Lantern Works", "funding_amount": 1000.0}


def test_repair_fixes_injected_defects(spark, no_broadcast):
    valid = [
        DEFAULT_FIELDS | {"funding_amount": float(amount)}
        for amount in range(800, 1200, 20)
    ]
    defects = [
        {"company_name": "Lantarn Works", "sector": None},
        {"investor": "KITE VC"},
        {"round": "Seed Round", "funding_amount": 1_000_000.0},
        {"funding_amount": 10.0},
    ]
    outlier = DEFAULT_FIELDS | {"funding_amount": 9000.0}
    epoch_dated = DEFAULT_FIELDS | {"date": date(1970, 1, 1)}
    deals = make_stored_deals(
        spark,
        *(DEFAULT_FIELDS | defect for defect in defects),
        epoch_dated,
        outlier,
        *valid,
    )
    expected = make_stored_deals(
        spark, *[DEFAULT_FIELDS] * 4, DEFAULT_FIELDS | {"date": None}, outlier, *valid
    )

    repaired = repair(deals)
    assert_rows(repaired.drop("repaired_fields"), map(tuple, expected.collect()))
    assert_rows(
        repaired.filter("repaired_fields != ''").select("id", "repaired_fields"),
        [
            (1, "company_name,sector"),
            (2, "investor"),
            (3, "funding_amount,round"),
            (4, "funding_amount"),
            (5, "date"),
        ],
    )


def test_repair_preserves_all_deals_and_reports_changed_fields(spark, awkward_dir):
    originals = {deal["id"]: deal for deal in read_rows(awkward_dir, "companies")}
    repaired = repaired_snapshot(spark, awkward_dir).collect()
    assert sorted(deal.id for deal in repaired) == sorted(originals)
    for deal in repaired:
        changed_fields = [
            name for name in DEAL_FIELDS if deal[name] != originals[deal.id][name]
        ]
        assert deal.repaired_fields == ",".join(changed_fields)
