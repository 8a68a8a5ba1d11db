import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.llm import queries, repeats
from fundlens.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from fundlens.llm.suffixes import anchored_runs, find_tied_suffixes
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, documents, generate_text

small_alphabet_bytes = st.text("ab\0", max_size=120).map(str.encode)


def assert_matches_brute_force(spark, rows, width, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (key, tuple(spans), corpus.remove_spans(text, spans), "extra")
        for (key, _), text, spans in zip(
            rows, texts, corpus.find_repeated_spans(texts, width)
        )
    )
    result_rows = find_duplicate_spans(
        documents(spark, rows), width, **options
    ).collect()
    assert expected == Counter(
        (
            row.doc_id,
            tuple(map(tuple, row.repeats.spans)),
            bytes(row.repeats.kept),
            row.owner,
        )
        for row in result_rows
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=120).map(str.encode), st.integers(1, 20))
def test_tied_suffixes_match_repeated_windows(data, depth):
    starts = np.arange(len(data) - depth + 1)
    window_counts = Counter(data[start : start + depth] for start in starts)
    expected = [
        start for start in starts if window_counts[data[start : start + depth]] > 1
    ]
    assert (
        sorted(find_tied_suffixes(data, starts, np.zeros_like(starts), depth))
        == expected
    )


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, max_size=4), st.integers(1, 60))
def test_each_window_gets_one_bucket_key_based_only_on_its_content(texts, width):
    anchor_by_window, covered = {}, []
    for runs in anchored_runs(texts, width):
        for text_index, run_start, count, anchor_offset, bucket_key in zip(
            *runs, strict=True
        ):
            for i in range(count):
                window = texts[text_index][run_start + i :][:width]
                assert anchor_by_window.setdefault(
                    window, (bucket_key, anchor_offset - i)
                ) == (bucket_key, anchor_offset - i)
                covered.append((text_index, run_start + i))
    starts_by_text = (range(len(text) - width + 1) for text in texts)
    assert covered == [
        (text_index, start)
        for text_index, starts in enumerate(starts_by_text)
        for start in starts
    ]


def test_query_matches_brute_force(spark, small_dir):
    rows = corpus.read_stored_rows(small_dir, "documents", "doc_id", "text")
    texts = [text.encode() for _, text in rows]
    expected = Counter()
    for (key, _), text, spans in zip(
        rows, texts, corpus.find_repeated_spans(texts, 200), strict=True
    ):
        deduplicated = corpus.remove_spans(text, spans)
        expected[
            key,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            corpus.sha256(deduplicated),
        ] += 1
    assert collect_multiset(queries.repeated_passages(spark, small_dir)) == expected


def test_edge_case_rows(spark):
    min_length_text = "".join(random.Random(0).choices("xyz", k=200))
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, f"<{min_length_text}>"),
        (5, f"({min_length_text}){min_length_text[1:]}"),
        (6, min_length_text[:100]),
        (7, min_length_text[100:]),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "abc" * 5000),
        (None, generate_text(1, 60)),
        (None, generate_text(1, 60)),
        (None, generate_text(2, 60)),
        (11, generate_text(3, 60)),
        (11, generate_text(4, 60)),
        (
            12,
            f"{generate_text(5, 30_000)} {generate_text(4, 40)} {generate_text(6, 40)}{generate_text(6, 40)}",
        ),
        (13, generate_text(5, 30_000)[30_000:70_000]),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_skewed_buckets_are_split_without_losing_matches(
    spark, no_broadcast, monkeypatch
):
    bounded_buckets = repeats._bounded_buckets
    max_bucket_sizes = []

    def bounded_buckets_spy(*args):
        buckets_df, persisted = bounded_buckets(*args)
        max_bucket_sizes.append(
            buckets_df.groupBy("digit").count().agg({"count": "max"}).first()[0]
        )
        return buckets_df, persisted

    monkeypatch.setattr(repeats, "_bounded_buckets", bounded_buckets_spy)
    rng = random.Random(0)
    passage = generate_text(0, 45)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(200)))

    rows = [
        (
            n,
            generate_noise()
            + passage[: rng.choice([150, 195, 400])]
            + generate_noise(),
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_runs=5)
    assert max_bucket_sizes[0] <= 5


def test_span_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}ü!"),
        (2, f"b©{shared}ö?"),
        (3, f" {shared}"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_duplicate_spans(docs_df, 10)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a!",
        2: "b?",
        4: None,
        5: "",
    }


def test_empty_table(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="byte or more"):
        find_duplicate_spans(documents(spark, []), 0)
