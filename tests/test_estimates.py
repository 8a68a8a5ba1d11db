"""Tests that approximate query results are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from fundlens.analytics import queries
from fundlens.analytics.estimates import PERCENTILES
from fundlens.functions.text import NULL_MARKERS
from tests.samples import read_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for deal in sorted(
        read_rows(data_dir, "companies"), key=lambda deal: deal["funding_amount"]
    ):
        for group_key in (("round", deal["round"]), ("all", None)):
            groups[group_key].append(deal["funding_amount"])

    actual = queries.approx_funding_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups) * len(PERCENTILES)
    for scope, funding_round, percentile, deal_count, amount in actual:
        amounts = groups[scope, funding_round]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * deal_count + 1
        assert deal_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * deal_count
            <= max_rank + tolerance
        )


def test_distinct_counts_roll_up_without_double_counting(spark, data_dir):
    groups = defaultdict(list)
    for deal in read_rows(data_dir, "companies"):
        sector, year = deal["sector"], deal["year"]
        if None not in (sector, year):
            for group_key in (
                (sector, year),
                (sector, None),
                (None, year),
                (None, None),
            ):
                groups[group_key].append(deal)

    actual = queries.approx_distinct_companies(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for sector, year, deal_count, *estimates in actual:
        assert deal_count == len(groups[sector, year])
        for column, estimate in zip(
            ("company_name", "investor"), estimates, strict=True
        ):
            exact = len({deal[column] for deal in groups[sector, year]} - {None})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_all_heavy_hitter_investors(spark, data_dir):
    raw_names = (row["investor"] for row in read_rows(data_dir, "raw_deals"))
    counts = Counter(
        name.strip() for name in raw_names if name and name not in NULL_MARKERS
    )
    del counts[""]
    total = counts.total()

    actual = queries.approx_heavy_investors(spark, data_dir).collect()
    assert {row.investor for row in actual} >= {
        n for n in counts if counts[n] >= 0.01 * total
    }
    for investor, approx_rows, total_rows in actual:
        assert total_rows == total and counts[investor] >= 0.005 * total
        assert abs(approx_rows - counts[investor]) <= 0.002 * total
