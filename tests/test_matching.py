"""Tests for matching, against brute force and ground truth. All corrupted reports are synthetic."""

import random
import string
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np

from fundlens.matching import linkage
from fundlens.matching.agreement import FIELDS, AgreementModel, agreement_levels
from fundlens.matching.labels import find_spelling_variants
from fundlens.matching.linkage import _build_distinct_records, link_reports
from fundlens.matching.names import cluster_names, find_similar_names
from fundlens.matching.near_duplicates import near_duplicates
from fundlens.schema import DEAL_FIELDS
from fundlens.sources.scratch import materialise
from fundlens.sources.store import Store
from tests.brute_force import edit_distance, find_connected_components
from tests.comparison import assert_rows
from tests.samples import SCHEMAS, make_stored_deals, make_stored_rows, table

LONG_NAME = "Very Long Name " * 12


def generate_misspelt_names() -> list[str]:
    rng = random.Random(8)
    random_names = [
        "".join(rng.choices("aaBb-é𠀋", k=rng.randrange(5, 9))) for _ in range(250)
    ]
    edit_chain = ["x" * (12 - n) + "y" * n for n in range(13)]
    transposed_names = ["Market One", "Makret One"]
    short_names = ["Zed", "ZED", "!!", ""]
    return [
        *random_names,
        *random_names[:40],
        *edit_chain,
        *transposed_names,
        *short_names,
        LONG_NAME,
        LONG_NAME + "x",
        "y" + LONG_NAME,
    ]


def brute_force_pairs(names) -> list[tuple]:
    match_keys = {
        name: "".join(filter(str.isalnum, name.lower())) for name in sorted(names)
    }
    eligible = [name for name, key in match_keys.items() if len(key) >= 6]
    scored_pairs = (
        (a, b, edit_distance(match_keys[a], match_keys[b]))
        for a, b in combinations(eligible, 2)
    )
    return [pair for pair in scored_pairs if pair[2] <= 1]


def test_similar_names(spark):
    names = generate_misspelt_names()
    deals_df = make_stored_deals(
        spark, *({"company_name": name} for name in [*names, None])
    )
    assert_rows(find_similar_names(deals_df), brute_force_pairs(names))


def test_name_clusters(spark, no_broadcast):
    names, expected = generate_misspelt_names(), []
    edges = [pair[:2] for pair in brute_force_pairs(names)] + [
        (name, name) for name in names
    ]
    for cluster in find_connected_components(edges):
        canonical = min(cluster, key=lambda name: (-names.count(name), name))
        deal_count = sum(map(names.count, cluster))
        expected += [
            (name, canonical, len(cluster), deal_count, 1000.0 * deal_count)
            for name in cluster
        ]
    deals_df = make_stored_deals(
        spark, *({"company_name": name} for name in [*names, None])
    )
    assert_rows(cluster_names(deals_df), expected)


def test_labels_match_on_normalised_key_without_fuzzy_matching(spark):
    investors = ["Kite II", "Kite II", "KITE-II", "Kite III", "?", "!", None]
    rounds = ["Seed Round", "Series A", "Series A", "Series-A", "Series B", "Round"]
    deals = [
        *({"investor": name} for name in investors),
        *({"round": name} for name in rounds),
    ]
    assert_rows(
        find_spelling_variants(make_stored_deals(spark, *deals)),
        [
            ("investor", "KITE-II", "Kite II", 1),
            ("round", "Seed Round", "Seed", 1),
            ("round", "Series-A", "Series A", 1),
        ],
    )


def test_near_duplicates_within_one_large_group(spark, no_broadcast):
    rng = random.Random(9)
    deals = make_stored_rows(
        {
            "date": date(1969, 10, 1) + timedelta(rng.randrange(200)),
            "funding_amount": float(rng.randrange(900, 1100, 5)),
        }
        for _ in range(1200)
    )
    expected = []
    for a, b in combinations(deals, 2):
        days_apart = abs((a["date"] - b["date"]).days)
        amounts = a["funding_amount"], b["funding_amount"]
        if days_apart <= 7 and 100 * (max(amounts) - min(amounts)) <= max(amounts):
            expected.append((a["id"], b["id"], "Acme", days_apart, *amounts))
    assert_rows(near_duplicates(table(spark, SCHEMAS["companies"], deals)), expected)


def generate_ground_truth_deals(rng: random.Random) -> list[dict]:
    """Generate multi-deal rounds with follow-ons, one dominant investor and many rounded amounts."""

    def generate_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=10)).title()

    investors = [generate_name() for _ in range(150)] + ["Dominant Capital"] * 75
    deals = []
    for _ in range(700):
        company = generate_name()
        company_investors = rng.sample(investors, 4)
        deal_date = date(2019, 1, 1) + timedelta(rng.randrange(700))
        for stage in ["Seed", "Series A", "Series B"][: rng.randint(1, 3)]:
            deal_date += timedelta(rng.randrange(100, 500))
            round_fields = {"company_name": company, "round": stage, "date": deal_date}
            for investor in rng.choices(company_investors, k=rng.randint(1, 3)):
                amount = round(rng.uniform(1e5, 9e5), rng.choice([2, -4]))
                deals.append(
                    round_fields | {"investor": investor, "funding_amount": amount}
                )
    return make_stored_rows(deals)


def retold(deal: dict, rng: random.Random) -> dict:
    name = deal["company_name"]
    typo_index = rng.randrange(10)
    corruptions = [
        {"company_name": name[:typo_index] + "q" + name[typo_index + 1 :]},
        {"investor": deal["investor"].upper()},
        {"date": deal["date"] + timedelta(rng.randint(1, 9))},
        {
            "funding_amount": round(
                deal["funding_amount"] * rng.choice([1.004, 1.1, 1000]), 2
            )
        },
        {"round": deal["round"] + " Round"},
        {rng.choice(DEAL_FIELDS): None},
    ]
    return deal | rng.choice(corruptions) if rng.random() < 0.4 else deal


def test_linkage_recovers_ground_truth_deals(spark, tmp_path):
    rng = random.Random(10)
    deals = generate_ground_truth_deals(rng)
    reports = {
        source: [retold(deal, rng) for deal in deals if rng.random() < 0.6]
        for source in ("export", "file", "snapshot")
    }
    store = Store(spark, str(tmp_path))
    tables = {
        source: table(spark, SCHEMAS["companies"], rows)
        for source, rows in reports.items()
    }
    merged_deals = link_reports(tables, store).collect()

    def get_field_values(record) -> tuple:
        return tuple(record[name] for name in DEAL_FIELDS)

    def get_linked_pairs(records, id_column: str) -> set[frozenset]:
        groups = defaultdict(set)
        for record in records:
            groups[record[id_column]].add(get_field_values(record))
        return {
            frozenset(pair)
            for group in groups.values()
            for pair in combinations(group, 2)
        }

    true_pairs = get_linked_pairs(
        (report for rows in reports.values() for report in rows), "id"
    )
    predicted_pairs = get_linked_pairs(store.read("records").collect(), "deal_id")
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.95
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.95
    for source, rows in reports.items():
        assert sum(deal[f"{source}_reports"] for deal in merged_deals) == len(rows)


def test_merge_fills_nulls_and_resolves_misspellings_by_majority_vote(spark, tmp_path):
    deal = {"company_name": "Lantern Works", "funding_amount": 123_456.78}
    second_deal = deal | {"funding_amount": 777_777.0}
    sources = {
        "a": make_stored_deals(spark, deal | {"city": None}, second_deal),
        "b": make_stored_deals(spark, deal | {"date": date(1970, 1, 1)}),
        "c": make_stored_deals(
            spark, *[deal | {"company_name": "Lantarn Works", "sector": None}] * 5
        ),
    }
    merged_df = link_reports(sources, Store(spark, str(tmp_path)))
    shared_values = ("Lantern Works", "Retail", "Nilgaon", date(2021, 3, 4))
    assert_rows(
        merged_df.select(
            "company_name", "sector", "city", "date", "funding_amount", "versions"
        ),
        [(*shared_values, 123_456.78, 3), (*shared_values, 777_777.0, 1)],
    )


def test_links_all_accepted_pairs_in_dense_block(spark, tmp_path):
    rng = random.Random(11)
    deals = generate_ground_truth_deals(rng)[:600]
    base_deal = {"company_name": "Dense Works", "funding_amount": 500_000.0}
    duplicates, distractors = [], []
    for i in range(60):
        name, deal_date = "".join(rng.choices(string.ascii_lowercase, k=10)), date(
            2022, 5, 1
        )
        amount = round(rng.uniform(4.9e5, 5.1e5), 2)
        distractors.append(
            base_deal | {"investor": name[::-1], "date": deal_date + timedelta(1)}
        )
        distractors.append(
            base_deal | {"investor": name, "date": deal_date, "funding_amount": amount}
        )
        corruptions = {
            "funding_amount": amount * 1000,
            "date": deal_date + timedelta(i % 3),
        }
        duplicates.append(
            base_deal | {"investor": name + " Capital" if i % 2 else name} | corruptions
        )
    reports = {
        "export": deals + make_stored_rows(distractors),
        "file": [retold(deal, rng) for deal in deals] + make_stored_rows(duplicates),
    }
    store = Store(spark, str(tmp_path))
    tables = {
        source: table(spark, SCHEMAS["companies"], rows)
        for source, rows in reports.items()
    }
    link_reports(tables, store)

    class_params = store.current().notes["agreement_model"]["kinds"].values()
    probabilities = [[params[name] for name in FIELDS] for params in class_params]
    model = AgreementModel(
        np.array([params["share"] for params in class_params]), np.array(probabilities)
    )
    features_df = (
        _build_distinct_records(tables)
        .filter("company_name = 'Dense Works'")
        .select("record_id", "traits")
    )
    assignments_df = store.read("records").select("record_id", "deal_id")
    block_df = materialise(features_df.join(assignments_df, "record_id"))
    other_df = block_df.toDF("other_id", "other", "other_deal")
    pairs_df = block_df.crossJoin(other_df).filter("record_id < other_id")
    comparisons_df = pairs_df.select(
        "deal_id", "other_deal", *agreement_levels(pairs_df.traits, pairs_df.other)
    )
    accepted_pairs = (
        materialise(comparisons_df).filter(model.match_probability() >= 0.5).collect()
    )
    assert len(accepted_pairs) >= 50 and all(
        row.deal_id == row.other_deal for row in accepted_pairs
    )


def test_pairs_are_compared_in_one_plan_without_joins(
    spark, tmp_path, no_broadcast, written_plans
):
    sources = {
        "a": make_stored_deals(spark, {}),
        "b": make_stored_deals(spark, {"city": None}),
    }
    merged_df = link_reports(sources, Store(spark, str(tmp_path)))
    comparison_plans = [plan for plan in written_plans if "levenshtein" in plan]
    assert len(comparison_plans) == 1 and "Join" not in comparison_plans[0]
    assert_rows(merged_df.select("city", "versions"), [("Nilgaon", 2)])


def test_tiling_large_blocks_preserves_candidate_pairs(spark, monkeypatch):
    rng = random.Random(12)
    deals = generate_ground_truth_deals(rng)[:200]
    reports_df = table(
        spark, SCHEMAS["companies"], deals + [retold(deal, rng) for deal in deals]
    )
    records_df = materialise(
        _build_distinct_records({"export": reports_df}).select("record_id", "traits.*")
    )
    baseline_pairs = sorted(linkage._generate_candidate_pairs(records_df, 3).collect())
    monkeypatch.setattr(linkage, "TILE_ROWS", 5)
    monkeypatch.setattr(linkage, "ROWS_PER_TASK", 20)
    assert (
        baseline_pairs
        and sorted(linkage._generate_candidate_pairs(records_df, 3).collect())
        == baseline_pairs
    )
