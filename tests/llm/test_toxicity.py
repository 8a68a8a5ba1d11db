"""Tests for toxicity severity grading. The toxic words and their documents are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fundlens.llm import queries
from fundlens.llm.ordinal import Sparse, fit_cumulative_link
from fundlens.llm.toxicity import (
    _sample_by_hash,
    drop_toxic,
    fit_severity,
    score_severity,
)
from fundlens.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


def labels(spark, rows):
    return corpus.make_dataframe(spark, rows, doc_id=pa.int64(), grade=pa.int32())


def generate_toxic_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    words += rng.choices(["Zwyxer!", "zwyxing", "“QUOFFY”"], k=[0, 3, 9, 27][grade])
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(key, generate_toxic_text(key, key % 4)) for key in range(600)]
    rows += [(0, generate_toxic_text(0, 0)), (600, None), (None, "no id")]
    label_rows = [(key, key % 4) for key in range(601)] + [
        (3, 0),
        (None, 1),
        (4, None),
        (9999, 3),
    ]
    return fit_severity(
        documents(spark, rows), labels(spark, label_rows), examples_per_grade=100
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0.5]
    thresholds = [-1, 0.5, 2]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = Sparse(*np.nonzero(features), features.ravel(), features.shape)
    fitted_params = fit_cumulative_link(
        sparse_features, grades, np.ones(len(features)), np.zeros(3)
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


@pytest.mark.parametrize("most", [1, 300, 9000])
def test_sampling_selects_rows_with_smallest_hashes(spark, most):
    hashed_df = spark.range(5000).selectExpr("id AS doc_id", "xxhash64(id) AS draw")
    expected = sorted(hashed_df.collect(), key=lambda row: row.draw)[:most]
    sample_weights = {
        row.doc_id: row.importance
        for row in _sample_by_hash(hashed_df, 5000, most).collect()
    }
    assert sample_weights == {row.doc_id: 5000 / len(expected) for row in expected}


def test_predicts_grades_for_unseen_documents(spark, model):
    rows = [(key, generate_toxic_text(key, key % 4)) for key in range(1000, 1200)]
    predictions = (
        score_severity(documents(spark, rows), model)
        .select("doc_id", "severity.*")
        .collect()
    )
    assert np.mean([row.grade == row.doc_id % 4 for row in predictions]) > 0.95
    assert np.mean([abs(row.expected - row.doc_id % 4) for row in predictions]) < 0.2
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()


def test_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(1, 100_000) + " zwyxer" * 5000
    rows = [(1, None), (2, ""), (None, generate_toxic_text(1, 3)), (3, "?!"), (3, "?!")]
    rows += [(4, text_with_toxic_suffix), (5, text_with_toxic_suffix[:9000])]
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3, 3, 5]


@pytest.mark.parametrize("graded", [[], [(1, 0)], [(1, 1)]])
def test_keeps_all_documents_when_trained_on_fewer_than_two_grades(spark, graded):
    docs_df = documents(spark, [(1, generate_toxic_text(1, 3))][: len(graded)])
    model = fit_severity(docs_df, labels(spark, graded))
    assert drop_toxic(docs_df, model).count() == len(graded)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(
        docs_df,
        labels_df.filter("doc_id % 4 > 0"),
        grade_column="toxic",
        split_flagged=2,
    )
    held_out_df = score_severity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    confusion_matrix = corpus.collect_multiset(
        held_out_df.selectExpr("toxic = 1", "severity.toxic_chance > 0.5")
    )
    assert len(model.thresholds) == 2
    assert confusion_matrix[True, True] > 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_query_grades_every_document(spark, medium_dir):
    predictions = {
        row.doc_id: row for row in queries.toxicity_grades(spark, medium_dir).collect()
    }
    assert len(predictions) == read_table(spark, medium_dir, "documents").count()
    assert all(0 <= row.expected_severity <= 2 for row in predictions.values())
    label_rows = corpus.read_stored_rows(medium_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean([predictions[key].toxic == toxic for key, toxic in label_rows]) > 0.95
    )
