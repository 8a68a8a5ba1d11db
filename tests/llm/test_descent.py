from collections import Counter

import numpy as np
import pytest

from fundlens.llm import queries
from fundlens.llm.descent import NNDescentConfig, cluster_embeddings
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, embeddings


def brute_force_groups(rows: list[tuple]) -> Counter:
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = corpus.find_component_ids(ids, ids[np.argwhere(adjacency)])
    return Counter(
        (key, n, component_ids[key], component_ids[key] == key)
        for key, n in zip(ids, adjacency.sum(1))
    )


def generate_clusters(*cluster_specs: tuple[int, int, float]) -> list[tuple]:
    """Generate (id, vector, label) rows from (cluster count, size, standard deviation) specs."""
    rng, rows = np.random.default_rng(0), []
    for num_clusters, size, std_dev in cluster_specs:
        for cluster in range(num_clusters):
            members = rng.normal(size=24) + rng.normal(0, std_dev, (size, 24))
            rows += [(vector, cluster % 2) for vector in members.astype(np.float32)]
    return [(int(key), *row) for key, row in zip(rng.permutation(len(rows)), rows)]


def test_query_matches_brute_force_on_skewed_clusters_and_duplicates(
    spark, tmp_path, no_broadcast
):
    rows = generate_clusters(
        (500, 1, 0), (100, 2, 0.25), (4, 25, 0.1), (1, 600, 0.2), (1, 500, 0)
    )
    rows += [(5000 + key, vector, 0) for key, vector, _ in rows[480:900:7]]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.near_copy_embeddings(spark, str(tmp_path))
    assert collect_multiset(result_df.drop("audited_recall")) == brute_force_groups(
        rows
    )


def test_nn_descent_recovers_from_poor_initialization(spark):
    rows = generate_clusters((12, 30, 0.15))
    poor_init_config = NNDescentConfig(orders=2, run_length=6, neighbours=4, recall=0)
    result_df = cluster_embeddings(
        embeddings(spark, rows), poor_init_config, within="label"
    )
    num_links, audited_recall = result_df.selectExpr(
        "sum(n_links)", "min(audited_recall)"
    ).first()
    expected_links = sum(count for _, count, *_ in brute_force_groups(rows))
    assert (
        0.97 * expected_links <= num_links <= expected_links and audited_recall >= 0.97
    )


def test_failed_audit_falls_back_to_exact_search(spark):
    rows = generate_clusters((150, 2, 0.2))
    low_recall_config = NNDescentConfig(
        orders=1, run_length=2, neighbours=1, attempts=1, tile_rows=40
    )
    result_df = cluster_embeddings(
        embeddings(spark, rows), low_recall_config, within="label"
    )
    assert collect_multiset(result_df.drop("audited_recall")) == brute_force_groups(
        rows
    )


@pytest.mark.parametrize("nodes", [3_000_000, 100_000_000, 10_000_000_000])
def test_order_count_scales_with_table_size(nodes):
    collision_probability = (1 - np.arccos(0.93) / np.pi) ** (1 + np.log2(nodes / 64))
    assert (1 - collision_probability) ** NNDescentConfig().orders_for(nodes) <= 0.01


def test_audit_sample_grows_to_detect_rare_links(spark):
    rows = generate_clusters((1500, 1, 0), (10, 2, 0.2))
    small_audit_config = NNDescentConfig(
        orders=1, run_length=2, neighbours=1, attempts=1, audit_size=10
    )
    result_df = cluster_embeddings(
        embeddings(spark, rows), small_audit_config, within="label"
    )
    expected_links = sum(count for _, count, *_ in brute_force_groups(rows))
    assert tuple(
        result_df.selectExpr("sum(n_links)", "min(audited_recall)").first()
    ) == (expected_links, 1.0)
    assert collect_multiset(result_df.drop("audited_recall")) == brute_force_groups(
        rows
    )


def test_adjacent_dense_clusters_are_linked_without_audit(spark):
    centres = np.zeros((2, 24))
    centres[:, :2] = [1, 0], [0.95, np.sqrt(1 - 0.95**2)]
    vectors = centres.repeat(200, axis=0) + np.random.default_rng(0).normal(
        0, 0.005, (400, 24)
    )
    rows = [(key, vector, 0) for key, vector in enumerate(vectors.astype(np.float32))]
    no_audit_config = NNDescentConfig(audit_size=0, tile_rows=150)
    result_df = cluster_embeddings(
        embeddings(spark, rows), no_audit_config, within="label"
    )
    assert collect_multiset(result_df.select("n_links", "component_id")) == {
        (399, 0): 400
    }
    assert collect_multiset(result_df.drop("audited_recall")) == brute_force_groups(
        rows
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0],
    ]
    singletons = [
        (key, vector, 0) for key, vector in enumerate(invalid_vectors, start=10)
    ]
    singletons += [
        (4, [1, 0], None),
        (5, [1, 0], None),
        (6, [1, 0], 1),
        (7, [1, 0, 0], 0),
    ]
    rows = [
        (1, [1, 0], 0),
        (2, [3e38, 1e37], 0),
        (3, [1, 0], 0),
        (3, [1, 0], 0),
        (None, [1, 0], 0),
    ]
    result_df = cluster_embeddings(embeddings(spark, rows + singletons), within="label")
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        *[(3, 2, 1, False)] * 2,
        (None, 0, None, True),
    ]
    expected += [(key, 0, key, True) for key, *_ in singletons]
    assert collect_multiset(result_df.drop("audited_recall")) == Counter(expected)


def test_empty_table(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0
