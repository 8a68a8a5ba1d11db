import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundlens.llm import queries
from fundlens.llm.graphs import smallest_reachable
from fundlens.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from fundlens.llm.signatures import MinHash
from fundlens.llm.tasks import BATCH_BYTES, map_batches
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, documents, generate_text

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, " \t\n"),
    (5, "Two words"),
    (6, "two\tWORDS\n"),
    (7, "two words\u00a0"),
    (8, "É"),
    (9, "é"),
    (10, generate_text(1, 40)),
    (10, generate_text(1, 40)),
    (None, generate_text(1, 40)),
    (None, generate_text(1, 40)),
    (11, generate_text(2, 50)),
    (11, generate_text(3, 40)),
    (12, generate_text(3, 41)),
    (13, generate_text(4, 150_000)),
    (14, generate_text(4, 140_000)),
    (15, generate_text(4, 60_000) + " " + generate_text(5, 90_000)),
    (16, "x" * 300_000 + "a"),
    (17, "x" * 300_000 + "b"),
]


def test_query_matches_brute_force(spark, small_dir):
    rows = corpus.read_stored_rows(small_dir, "documents", "doc_id", "text")
    result_df = queries.near_copy_documents(spark, small_dir)
    assert collect_multiset(result_df) == corpus.find_near_duplicate_groups(rows, 3, 85)


def test_finds_all_links_when_variants_span_many_blocks(spark, no_broadcast):
    rng = random.Random(0)
    variants = [generate_text(0, 120).split()]
    for i in range(300):
        variant = list(rng.choice(variants))
        for position in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            variant[position] = f"changed{i}"
        variants.append(variant)
    texts = [" ".join(words) for words in variants + [variants[7]] * 150]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    expected = corpus.find_near_duplicate_groups(rows, 3, 85)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 150
    result_df = cluster_near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), block_documents=20
    )
    assert collect_multiset(result_df) == expected


def test_edge_case_rows(spark):
    expected = corpus.find_near_duplicate_groups(EDGE_CASE_ROWS, 5, 80)
    assert (
        collect_multiset(cluster_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, None, None, 11, 13, 15, 16, 17]
    assert collect_multiset(deduplicated_df.select("doc_id", "node")) == Counter(
        (key, "extra") for key in ids
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_estimates_are_corrected_for_chance_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for seed in range(30):
        words = [f"{seed}-{i}" for i in range(400 - shared)]
        texts = [" ".join(words[:200]).encode(), " ".join(words[-200:]).encode()]
        signature_a, signature_b = minhash.packed(
            minhash.minima(*minhash.shingle_sets(texts))
        )
        assert signature_a.nbytes == 256 * bits // 8
        estimates.append(minhash.estimate(signature_a, signature_b))
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.035)


def test_pairs_at_threshold_pass_lsh_banding_and_signature_filter():
    minhash = MinHash(shingle_words=1, threshold=0.85)
    for seed in range(300):
        words = [f"{seed}-{i}" for i in range(20)]
        texts = [" ".join(words).encode(), " ".join(words[:17]).encode()]
        signatures = minhash.minima(*minhash.shingle_sets(texts))
        assert np.equal(*minhash.band_keys(signatures)).any()
        assert minhash.estimate(*minhash.packed(signatures)) >= minhash.least_estimate
    assert minhash.reaches_threshold(17, 20) and not minhash.reaches_threshold(
        849, 1000
    )


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    edges = [
        (9, 4),
        (4, 7),
        (7, -2),
        (5, 6),
        (6, 5),
        (8, 8),
        *((100, n) for n in range(20, 40)),
    ]
    edges_df = corpus.make_dataframe(
        spark, edges, one=pa.int64(), other=pa.int64()
    ).select("one", "other")
    expected = corpus.find_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    del expected[8]
    assert dict(smallest_reachable(edges_df, links_per_task).collect()) == expected


def test_small_graph_is_contracted_within_existing_partitions(spark, monkeypatch):
    partition_counts = []

    def map_batches_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    monkeypatch.setattr(f"{smallest_reachable.__module__}.map_batches", map_batches_spy)
    chains_df = (
        spark.range(0, 120, numPartitions=4)
        .filter("id % 50 < 49")
        .selectExpr("id", "id + 1")
    )
    assert collect_multiset(smallest_reachable(chains_df)) == Counter(
        (n, n - n % 50) for n in range(121)
    )
    assert partition_counts == [4]


def test_each_task_needs_only_one_python_worker(spark, written_plans):
    text = generate_text(1, 300)
    clusters_df = cluster_near_duplicates(
        documents(spark, [(1, text), (2, text + " more")])
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
    ]
    assert max(plan.count("MapInArrow") for plan in written_plans) == 1


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_stats = map_batches(
        texts_df, measure_batches, "rows long, size long"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 200
    assert max(batch.size for batch in batch_stats) < 1.1 * BATCH_BYTES
