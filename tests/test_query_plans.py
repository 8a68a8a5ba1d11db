"""Regression tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from fundlens.catalogue import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_parses_each_amount_once_and_shuffles_once(plan_of):
    plan = plan_of("clean_deals")
    assert nodes(plan).count("Exchange") == nodes(plan).count("Scan") == 1
    assert plan.count("translate(") == 1
    assert "Python" not in plan and "lambdafunction" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_companies", "company_name:string,sector:string,funding_amount:double"),
        ("top_investors", "funding_amount:double,investor:string"),
        ("city_hotspots", "city:string"),
    ],
)
def test_rankings_prune_columns_and_avoid_global_sort(plan_of, name, columns):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "TakeOrderedAndProject" in nodes(plan) and "Sort" not in nodes(plan)
    assert nodes(plan).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["top_companies_per_sector_year", "stratified_audit_sample"]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_lookups_use_partition_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("clustered_table_lookups")
    assert re.search(r"PartitionFilters: .*\(year#\d+ = 2021\)", plan)
    assert "EqualTo(sector,Cold Chain)" in plan and "EqualTo(round,Series A)" in plan
    assert "Exchange" not in nodes(plan)


@pytest.mark.parametrize(
    "name", ["amount_range_check", "inject_defects", "schema_check"]
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in nodes(plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "quality_before_after",
        "funding_stats_by_group",
        "investor_portfolios",
        "yearly_trend_converted",
        "near_duplicate_deals",
        "investor_trailing_year",
        "source_profile",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(plan_of, no_broadcast, name):
    assert not re.search("Cartesian|Broadcast|Python|percentile", plan_of(name))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("records_per_sector", "sector"),
        ("records_per_round", "round"),
        ("date_nulls", "date"),
    ],
)
def test_single_column_checks_prune_other_columns(plan_of, name, column):
    assert f"ReadSchema: struct<{column}:string>" in plan_of(name)
