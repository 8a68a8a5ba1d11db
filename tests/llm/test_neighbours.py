import numpy as np
import pytest

from fundlens.llm import queries
from fundlens.llm.forest import Forest
from fundlens.llm.neighbours import build_index, search_index
from tests.llm import corpus
from tests.llm.corpus import embeddings, grouped


def compute_recall(result_df, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Validate ranks and distances, then return recall@10 against a brute-force search."""
    hits = []
    by_query = grouped(result_df.collect(), "query_id", "rank")
    assert sorted(by_query) == sorted(ids[ids % 100 == 0])
    for query_id, rows in by_query.items():
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[ids == query_id], axis=1
        )
        ground_truth = sorted(
            (distance, key) for distance, key in zip(distances, ids) if key != query_id
        )
        distance_by_id = {key: distance for distance, key in ground_truth}
        assert [row.rank for row in rows] == list(range(1, 11))
        assert all(
            row.score == pytest.approx(distance_by_id[row.vec_id], rel=1e-12)
            for row in rows
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += [key in {row.vec_id for row in rows} for _, key in ground_truth[:10]]
    return np.mean(hits)


def test_query_recall(spark, large_dir):
    ids, vectors = zip(
        *corpus.read_stored_rows(large_dir, "embeddings", "vec_id", "embedding")
    )
    result_df = queries.nearest_embeddings(spark, large_dir)
    assert dict(result_df.dtypes)["rank"] == "int"
    assert compute_recall(result_df, np.array(ids), np.array(vectors)) >= 0.93


def test_saved_sharded_index_recall_with_duplicate_vectors(
    spark, tmp_path, no_broadcast
):
    vectors = np.random.default_rng(0).normal(size=(3000, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    build_index(embeddings_df, shard_numbers=50_000).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert [row.recall >= 0.98 for row in index_df.select("recall").collect()] == [
        True
    ] * 4
    result_df = search_index(
        index_df, embeddings_df.filter("vec_id % 100 = 0"), block_queries=8
    )
    assert compute_recall(result_df, np.arange(3000), vectors) >= 0.95


def test_clustered_vectors_need_few_leaf_visits():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.2, (6000, 32)
    )
    forest = Forest.from_bytes(Forest.grow(np.arange(6000), vectors, 4, 48).to_bytes())
    leaf_visits, recall = forest.calibrate(10, 0.98)
    assert leaf_visits * 48 < 0.15 * len(vectors) and recall >= 0.98
    assert (np.bincount(np.concatenate(list(forest.leaves(vectors[0])))) == 4).all()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (1, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (4, [1, 9]),
        (4, [1, 3]),
    ]
    rows += [(None, [1, 0]), (5, [1, 0, 0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = embeddings(spark, rows)
    result_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 3.0),
    ]


def test_empty_table(spark):
    empty_df = embeddings(spark, [])
    assert search_index(build_index(empty_df), empty_df).count() == 0
