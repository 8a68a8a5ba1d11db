"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fundlens.llm import queries
from fundlens.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from fundlens.llm.votes import PRIOR_RELIABILITY, CLASS_PRIOR, estimate_reliabilities
from tests.llm import corpus
from tests.llm.corpus import find_validated_spans, documents

MASKING_CASES = {
    "Contact Maria Garcia on (415) 555-0134.": "Contact [NAME] on [LOCALPHONE].",
    "I saw Dr. Quorra Velbin, who lives at 12 Old Mill Road.": (
        "I saw Dr. [NAME], who lives at [ADDRESS]."
    ),
    "SSN: 219-09-9999, card 4111 1111 1111 1112": "SSN: [SSN], card [CARDLIKE]",
    "😀 a.b@mail.example.com é 10.0.0.1": "😀 [EMAIL] é [IP]",
    "+1 4222222222222 or x@10.0.0.1": "[PHONE] or [EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "She flew to New York on 12 March Next year, order 415-555-0134.",
    "Part 999-00-0000 of build 300.1.2.3 has 1234567890123456 states.",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(documents(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS])))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < CLASS_PRIOR, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_query_matches_brute_force_without_python_udfs(spark, medium_dir):
    result_df = queries.personal_data_spans(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", corpus.get_executed_plan(result_df)
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for key, text in corpus.read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = find_validated_spans(text)
        counts, serialized = Counter(span[0] for span in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        expected_counts = (
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert rows_by_id.pop(key) == (
            key,
            *expected_counts,
            corpus.sha256(serialized),
            serialized,
        )
    assert not rows_by_id


def test_validated_spans_match_reference_on_random_and_long_texts(spark, model):
    rng = random.Random(0)
    parts = [
        *"a.@_-+ (\n\0😀",
        "1",
        "0255",
        "256",
        "1.2",
        "b.c",
        "4111111111111111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 a@b.c," * 700,
    ]
    result_df = find_personal_data(documents(spark, enumerate(texts)), model)
    for key, spans in result_df.select("doc_id", "spans").collect():
        assert [
            tuple(span)[:3] for span in spans if span.certain
        ] == find_validated_spans(texts[key])


def test_masking_includes_likely_spans_and_preserves_other_data(spark, model):
    expected = MASKING_CASES | {text: text for text in [*NON_PII_TEXTS, "x" * 500_000]}
    expected["é 1.2.3.4 a@b.c," * 700] = "é [IP] [EMAIL]," * 700
    rows = [(key, text) for text in expected for key in (None, 1, 1)]
    docs_df = documents(spark, rows)
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert corpus.collect_multiset(
        masked_df.select("doc_id", "text", "spans")
    ) == Counter((key, expected[text], "extra") for key, text in rows)


def test_labeler_reliability_drops_when_other_labelers_disagree(spark):
    texts = ["We met at the Victory Martin Airport."] * 200 + [
        "Mr John Smith said so."
    ] * 20
    reliabilities = fit_span_model(documents(spark, enumerate(texts))).reliabilities[
        "name"
    ]
    assert (
        reliabilities["family_name"]
        < 0.6
        < PRIOR_RELIABILITY
        < reliabilities["given_name"]
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    model = fit_span_model(empty_df)
    assert set(model.reliabilities["name"].values()) == {PRIOR_RELIABILITY}
    assert find_personal_data(empty_df, model).count() == 0
