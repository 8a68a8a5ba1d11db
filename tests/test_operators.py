"""Test the distributed operators against brute force, including their handling of skewed keys."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundlens.operators.components import connected_components
from fundlens.operators.joins import (
    null_safe_join,
    repeated_join,
    skew_join,
    tiled_join,
)
from fundlens.operators.medians import exact_medians
from fundlens.operators.ordering import number_rows, sequence_groups
from fundlens.operators.skew import find_frequent_values, find_hot_keys
from fundlens.session import temporary_settings
from tests.brute_force import find_connected_components
from tests.comparison import assert_rows, collect_rows
from tests.samples import table


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with key 0, a third with null keys, a third with unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def sixteen_tasks(spark, no_broadcast):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, settings):
        yield


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_frequent_value_counts_are_within_error_bound(skewed):
    ((value, count, total),) = find_frequent_values(
        skewed, F.col("key"), 0.01
    ).collect()
    assert (value, total) == (0, 20_000)
    assert 0 <= count - 10_000 <= 0.002 * total


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert (
        find_hot_keys(skewed, ["id"]) == find_hot_keys(skewed.limit(0), ["key"]) == {}
    )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(100_000).select(F.greatest("id", F.lit(400)).alias("key"))
    assert find_hot_keys(df, ["key"]) == {}
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        (num_salts,) = find_hot_keys(df, ["key"]).values()
    assert num_salts >= 80


def test_skew_join_with_keys_from_does_not_evaluate_left_input(skewed, no_broadcast):
    failing_df = skewed.filter(F.assert_true(F.col("id") < 0).isNull())
    skew_join(
        failing_df,
        skewed.groupBy("key").count(),
        ["key"],
        spread_by=["id"],
        keys_from=skewed,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup = table(
        spark, "key int, label string", [(0, "hot"), (4, "cold"), (-1, "unused")]
    )
    salted = skew_join(skewed, lookup, ["key"], spread_by=["id"], how=how)
    unsalted = null_safe_join(skewed, lookup, ["key"], how)
    assert Counter(collect_rows(salted)) == Counter(collect_rows(unsalted))


def test_skew_join_spreads_hot_keys_across_partitions(skewed, sixteen_tasks):
    joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"])
    assert joined.count() == 30_000
    assert largest_partition_share(joined) < 0.15


def test_repeated_join_spreads_hot_keys_for_every_lookup(spark, no_broadcast):
    facts = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(27_000)))
    with repeated_join(facts, "key", spread_by=["id"]) as join:
        for factor in (2, 3):
            lookup = spark.range(30_000).selectExpr(
                "id AS key", f"id * {factor} AS multiple"
            )
            joined = join(lookup)
            assert (
                joined.filter(f"multiple = key * {factor}").count()
                == joined.count()
                == 30_000
            )
            assert largest_partition_share(joined) < 0.6


def test_tiled_join_returns_all_matches_and_balances_partitions(spark, sixteen_tasks):
    keys = ["big"] * 200 + [None] * 30 + ["small", "small", "alone"]
    left = table(spark, "a int, key string", enumerate(keys))
    right = table(spark, "b int, key string", enumerate(keys[50:-1]))
    joined = tiled_join(left, right, ["key"], tile_rows=10).select("key", "a", "b")
    expected = [
        (k, a, b)
        for a, k in enumerate(keys)
        for b, j in enumerate(keys[50:-1])
        if k == j
    ]
    assert_rows(joined, expected)
    assert largest_partition_share(joined) < 0.15


def test_exact_medians_on_edge_case_distributions(spark, no_broadcast):
    rng = random.Random(1)
    groups = {
        "one": [5.0],
        None: [1.0, 2.0, 3.0, 10.0],
        "far apart": [-1.7e308, 5e-324, 1e-300, 1.7e308],
        "around zero": [-1.0, -0.0, 0.0, 2.0],
        "neighbouring doubles": [1 + n * math.ulp(1) for n in range(1001)],
        "mostly equal": [7.0] * 500 + [rng.uniform(0, 100) for _ in range(501)],
        "negative": [-rng.lognormvariate(10, 3) for _ in range(2000)],
        "narrow": [rng.uniform(1000, 1000.001) for _ in range(2001)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = table(spark, "key string, value double", [*rows, ("only nulls", None)])
    result = exact_medians(df, ["key"], F.col("value"), "median")
    assert dict(result.collect()) == {
        key: statistics.median(vals) for key, vals in groups.items()
    }


@pytest.mark.parametrize("step", [0.0, 2.0**-50, 2.0**-24])
def test_exact_medians_on_values_too_dense_for_initial_histogram(spark, step):
    dense_df = spark.range(30_001).select((1 + F.col("id") * step).alias("value"))
    df = dense_df.union(table(spark, "value double", [(0.5,), (0.6,), (7.0,), (8.0,)]))
    assert (
        exact_medians(df, [], F.col("value"), "median").first().median
        == 1 + 15_000 * step
    )


def test_weighted_median_without_grouping_keys(spark):
    df = table(spark, "value int, n int", [(1, 3), (2, 1), (10, 4)])
    assert_rows(
        exact_medians(df, [], F.col("value"), "median", weight=F.col("n")), [(6.0,)]
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, skewed):
    numbered = collect_rows(number_rows(skewed, "number", first=101))
    assert sorted(row[0] for row in numbered) == list(range(101, 30_101))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        renumbered = number_rows(skewed.repartition(7), "number", first=101)
        assert set(collect_rows(renumbered)) == set(numbered)


@pytest.mark.parametrize("large_group_rows", [10, 10_000])
def test_sequence_groups(spark, large_group_rows):
    rng = random.Random(2)
    keys = ["hot", "hot", None, *"abcdefgh"]
    rows = [
        (rng.choice(keys), step, rng.random() < 0.7, rng.choice([None, step]))
        for step in range(600)
    ]
    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            next_note = group[index + 1][3] if index + 1 < len(group) else None
            expected.append((*row, sum(r[2] for r in group[: index + 1]), next_note))

    reversed_df = table(
        spark, "key string, step int, counts boolean, note int", rows[::-1]
    )
    result = sequence_groups(
        reversed_df,
        "key",
        ["step"],
        counted=F.col("counts"),
        peek="note",
        large_group_rows=large_group_rows,
    )
    assert_rows(result, expected)


def test_connected_components_on_chain_star_and_isolated_pairs(spark, no_broadcast):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1400)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (2000, 2000), (3001, 3000)]
    members = defaultdict(set)
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in members.items())
