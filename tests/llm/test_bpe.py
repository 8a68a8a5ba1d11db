import json
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlens.llm import bpe, queries
from fundlens.llm.tokens import BoundedCache, library_encoder, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, documents, generate_text, sha256

FRAGMENTS = [
    *"aAsΣς'’1é.İ\x1c\x85\xa0\u0301\u2003\0 \n\t\v😀",
    "<|endoftext|>",
    "the",
    "'ll",
    "  ",
]
texts = st.one_of(
    st.text(max_size=30),
    st.text(st.characters(min_codepoint=0x20, max_codepoint=0x17F), max_size=8),
    st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
)


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer, str]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return (
        bpe.Codec(json.loads(tokenizer_json)),
        Tokenizer.from_str(tokenizer_json),
        tokenizer_json,
    )


def tokenize_with_reference(
    text: str | None, name: str = queries.TOKENIZER_FILENAME
) -> tuple[list[int], str]:
    tokenizer = both(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(text=texts)
def test_encode_and_decode_match_reference_tokenizer(name, text):
    codec, _, tokenizer_json = both(name)
    ids = codec.encode([text.encode()])
    assert (ids[0].as_py(), codec.decode(ids)[0].as_py()) == tokenize_with_reference(
        text, name
    )
    assert library_encoder(tokenizer_json).encode([text.encode()]) == ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_latin_character_classes_match_reference_tokenizer(name):
    samples = [f"{char}a{char}1{char}{char}.{char}" for char in map(chr, range(0x250))]
    actual = both(name)[0].encode([text.encode() for text in samples])
    assert actual.to_pylist() == [
        tokenize_with_reference(text, name)[0] for text in samples
    ]


def test_merge_skips_stale_entries_and_prefers_leftmost_on_ties():
    merges = {(2, 3): (0, 5), (1, 2): (1, 4), (1, 1): (2, 6)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [1, 5]
    assert bpe.merge_symbols([1, 1, 1], merges) == [6, 1]
    assert bpe.merge_symbols([], merges) == []


def test_cache_size_is_bounded():
    word_cache = BoundedCache(str.upper, size=8)
    assert [word_cache[f"w{i}"] for i in range(50)][-1] == "W49"
    assert (
        word_cache["x" * 100]
        and len(word_cache) <= 8
        and "w0" in word_cache
        and "x" * 100 not in word_cache
    )


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    expected = Counter()
    for doc_id, text in corpus.read_stored_rows(
        small_dir, "documents", "doc_id", "text"
    ):
        ids, decoded = tokenize_with_reference(text)
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert collect_multiset(queries.token_digests(spark, small_dir)) == expected


def test_byte_level_round_trip_handles_edge_cases(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (1, None),
        (2, ""),
        (None, " É\n"),
        (3, "a  b"),
        (3, "a  b"),
        (4, "ab" * 40_000),
    ]
    rows.append((5, generate_text(0, 2000) * 50))
    encoded_df = bpe.encode(documents(spark, rows), path, output="row")
    decoded_df = bpe.decode(encoded_df, path, ids_column="row")
    assert collect_multiset(decoded_df.select("doc_id", "decoded", "node")) == Counter(
        (doc_id, text or "", "extra") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_path):
    rows = [(None,), ([],), ([0, None, -5, 10**8, 1],)]
    df = corpus.make_dataframe(spark, rows, ids=pa.list_(pa.int32()))
    decoded_df = bpe.decode(df, tokenizer_path).select("decoded")
    assert collect_multiset(decoded_df) == {("",): 2, ('! "',): 1}


def test_round_trip_handles_empty_input(spark, tokenizer_path):
    assert bpe.round_trip(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    model = {"type": "BPE", "byte_fallback": True}
    (tmp_path / "other.json").write_text(
        json.dumps({"model": model, "decoder": None, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))
