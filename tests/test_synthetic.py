"""Tests that synthetic data follows the expected distributions and depends only on the seed."""

import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundlens.cleaning.recipe import clean
from fundlens.functions.text import NULL_MARKERS
from fundlens.schema import DEAL_FIELDS, OTHER_ROUND_RANGE, ROUND_RANGES
from fundlens.sources.tables import read_table
from fundlens.synthetic import deals, defects, queries
from tests.comparison import assert_rows, collect_rows
from tests.samples import read_rows

DEFECT_PROBABILITIES = {
    "zero": 0.02,
    "negative": 0.98 * 0.03,
    "blank": 0.98 * 0.97 * 0.08,
}
NO_DEFECT_PROBABILITY = 1 - sum(DEFECT_PROBABILITIES.values())


def assert_matches_distribution(values, probabilities):
    """Assert that each value's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    if not isinstance(probabilities, dict):
        probabilities = dict.fromkeys(probabilities, 1 / len(probabilities))
    assert counts.keys() <= probabilities.keys()
    for value, probability in probabilities.items():
        mean = counts.total() * probability
        assert (
            abs(counts[value] - mean) <= 5 * math.sqrt(mean * (1 - probability)) + 1
        ), value


def test_generated_deals_are_uniformly_distributed(spark, large_dir):
    deals_pdf = queries.generate_deals(spark, large_dir).toPandas()
    deal_numbers = deals_pdf.groupby(
        ["company_name", "sector"], dropna=False
    ).deal_no.agg(sorted)
    roster = {tuple(row.values()) for row in read_rows(large_dir, "company_roster")}
    low, high = (deals_pdf["round"].map(ROUND_RANGES).str[i] for i in (0, 1))

    assert len(deal_numbers) == sum(name is not None for name, _ in roster)
    assert_matches_distribution(map(tuple, deal_numbers), [(1,), (1, 2), (1, 2, 3)])
    assert_matches_distribution(deals_pdf.investor, deals.INVESTORS)
    assert_matches_distribution(
        (deal_date.year for deal_date in deals_pdf.date), range(2018, 2025)
    )
    assert_matches_distribution(
        4 * (deals_pdf.funding_amount - low) // (high - low), range(4)
    )
    city_round_pairs = [
        (city, round_name) for city in deals.CITIES for round_name in ROUND_RANGES
    ]
    assert_matches_distribution(
        zip(deals_pdf.city, deals_pdf["round"], strict=True), city_round_pairs
    )
    assert deals_pdf.funding_amount.round(2).equals(deals_pdf.funding_amount)


def test_generate_deals_supports_custom_market(spark, large_dir):
    market = deals.Market(
        ["Ilavur"], ["Kite VC"], ["Grant"], first_year=2000, last_year=2000
    )
    deals_df = deals.generate_deals(
        read_table(spark, large_dir, "company_roster"), 1, market
    )
    in_range = F.bool_and(F.col("funding_amount").between(*OTHER_ROUND_RANGE))
    assert_rows(
        deals_df.groupBy("city", "investor", "round").agg(
            F.min("date"), F.max("date"), in_range
        ),
        [("Ilavur", "Kite VC", "Grant", date(2000, 1, 1), date(2000, 12, 31), True)],
    )


@pytest.mark.parametrize(
    "draw", [queries.draw_category, queries.draw_date, queries.draw_amount]
)
def test_individually_sampled_columns_match_generated_deals(spark, small_dir, draw):
    sampled_df = draw(spark, small_dir)
    assert_rows(
        sampled_df,
        collect_rows(
            queries.generate_deals(spark, small_dir).select(*sampled_df.columns)
        ),
    )


def test_inject_defects_matches_expected_rates_and_preserves_other_values(
    spark, medium_dir
):
    deals_by_id = {deal["id"]: deal for deal in read_rows(medium_dir, "companies")}
    rows = queries.inject_defects(spark, medium_dir).collect()
    originals = {row.id: row for row in rows if row.copy_no == 1}

    assert originals.keys() == deals_by_id.keys()
    assert_matches_distribution(
        (row.defect for row in originals.values()),
        DEFECT_PROBABILITIES | {"none": NO_DEFECT_PROBABILITY},
    )
    assert_matches_distribution(
        Counter(row.id for row in rows).values(), {1: 0.95, 2: 0.05}
    )
    for row in rows:
        deal, raw_amount = deals_by_id[row.id], row.funding_amount
        assert row[2:] == originals[row.id][2:]
        assert all(
            row[name] == deal[name] for name in DEAL_FIELDS if name != "funding_amount"
        )
        if row.defect == "negative":
            assert -5000 <= float(raw_amount) <= -100
        else:
            assert raw_amount == {"blank": "", "zero": "0"}.get(
                row.defect, str(deal["funding_amount"])
            )


@pytest.mark.parametrize(
    ("inject", "kinds"),
    [
        (queries.inject_blanks, [("blank", 1)]),
        (queries.inject_duplicates, [("none", 2)]),
        (queries.inject_invalid_amounts, [("negative", 1), ("zero", 1)]),
    ],
)
def test_defect_types_can_be_injected_separately(spark, small_dir, inject, kinds):
    defects_df = inject(spark, small_dir).select("defect", "copy_no").distinct()
    assert_rows(defects_df, [("none", 1), *kinds])


def test_dirty_csv_mixes_amount_formats_and_cleans_to_subset_of_generated_deals(
    spark, medium_dir
):
    patterns = {
        "blank": "",
        "zero": "0",
        "negative": "-.*",
        "plain": r"\d+\.\d\d?",
        "dollar_cents": r"\$[\d,]+\.\d\d",
        "dollar_whole": r"\$[\d,]+",
        "rupee_cents": r"₹[\d,]+\.\d\d",
    }
    dirty_df = queries.generate_dirty_csv(spark, medium_dir)
    raw_amounts = [row.funding_amount or "" for row in dirty_df.distinct().collect()]
    formats = (
        next(name for name in patterns if re.fullmatch(patterns[name], text))
        for text in raw_amounts
    )
    assert_matches_distribution(
        formats,
        dict.fromkeys(patterns, NO_DEFECT_PROBABILITY / 4) | DEFECT_PROBABILITIES,
    )

    def normalise_name(name: str | None) -> str | None:
        return None if name in (None, *NULL_MARKERS) else name.strip().title() or None

    generated_rows = {
        (
            normalise_name(row.company_name),
            normalise_name(row.sector),
            row.city,
            int(row.funding_amount),
            *row[5:],
        )
        for row in queries.generate_deals(spark, medium_dir).collect()
    }
    cleaned_rows = {
        (*row[:3], int(row.funding_amount), *row[4:8])
        for row in clean(dirty_df).collect()
    }
    assert cleaned_rows < generated_rows


def test_shuffled_order_is_uncorrelated_with_input_and_across_seeds(spark, medium_dir):
    first_pdf, second_pdf = (
        queries.shuffle_rows(spark, medium_dir, seed).toPandas() for seed in (42, 43)
    )
    assert sorted(first_pdf.position) == list(range(1, len(first_pdf) + 1))
    joined_pdf = first_pdf.drop(columns="company_name").merge(
        second_pdf[["id", "position"]], on="id"
    )
    correlations = joined_pdf.rank().corr().position_x.drop("position_x")
    assert correlations.abs().max() <= 5 / math.sqrt(len(first_pdf))


@pytest.mark.parametrize(
    ("source", "job"),
    [
        ("company_roster", deals.generate_deals),
        ("companies", lambda df, seed: defects.shuffle_rows(df, ["id"], seed)),
        ("companies", lambda df, seed: defects.mix_amount_styles(df, ["id"], seed)),
        (
            "deal_feed",
            lambda df, seed: defects.inject_defects(df, ["message_id"], seed),
        ),
    ],
)
def test_output_depends_on_seed_not_partitioning(spark, small_dir, source, job):
    df = read_table(spark, small_dir, source)
    baseline_counts = Counter(collect_rows(job(df, 1)))
    assert baseline_counts == Counter(collect_rows(job(df.repartition(7), 1)))
    assert baseline_counts != Counter(collect_rows(job(df, 2)))
