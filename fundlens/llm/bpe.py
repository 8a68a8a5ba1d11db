"""Byte-pair encoding and decoding with a vocabulary in the JSON format of ``tokenizers``.

The file's normaliser and pre-tokeniser split text into words. A word's symbols form a doubly
linked list, and a priority queue yields adjacent pairs by merge rank. Stale entries, whose symbols
have changed since they were queued, are skipped, so a word of n symbols takes O(n log n) time.
Decoding concatenates vocabulary strings. Both work row by row and need no shuffle.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.arrays import counts_to_offsets, from_list_array, to_list_array
from fundlens.llm.tasks import (
    SUB_BATCH_BYTES,
    ship_library,
    slices_by_weight,
    make_text_udf,
    utf8_bytes,
)
from fundlens.llm.text_rules import BYTE_TO_UNICODE
from fundlens.llm.tokens import ENCODED_BYTES, Encoder, broadcast_definition

_TOMBSTONE = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(
    df: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Tokenise each document's full text and add the token ids as ``output``.

    No special tokens are added, but those present in the text are recognised. Null or empty text
    yields no ids, and out-of-vocabulary symbols are dropped. Rows are encoded independently, so
    document ids and duplicates have no effect and empty input gives empty output. Other columns
    pass through, except an existing ``output`` column, which is replaced.
    """
    definition = _broadcast_validated_definition(df, tokenizer_path)

    def encode_batch(texts: list[bytes]) -> pa.Array:
        return _get_cached_codec(definition.value).encode(texts)

    encode_udf = make_text_udf(
        df.sparkSession, encode_batch, "array<int>", ENCODED_BYTES
    )
    return df.withColumn(output, encode_udf(utf8_bytes(text_column)))


def decode(
    df: DataFrame,
    tokenizer_path: str,
    *,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, and add the text as ``output``.

    A null list decodes to an empty string, and null or unknown ids are dropped. If the tokenizer
    has no decoder, tokens are joined with spaces. Other columns are handled as in ``encode``.
    """
    definition = _broadcast_validated_definition(df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in slices_by_weight(
                np.diff(from_list_array(ids)[1]), SUB_BATCH_BYTES
            ):
                yield _get_cached_codec(definition.value).decode(ids[batch_slice])

    ship_library(df.sparkSession)
    ids = F.array_compact(column(ids_column))
    return df.withColumn(output, F.arrow_udf(decode_batches, "string")(ids))


def round_trip(
    df: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Encode and decode in one pass, adding ``output`` as a struct of ``ids`` and ``decoded``."""
    definition = _broadcast_validated_definition(df, tokenizer_path)

    def round_trip_batch(texts: list[bytes]) -> pa.Array:
        codec = _get_cached_codec(definition.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return_type = "struct<ids: array<int>, decoded: string>"
    round_trip_udf = make_text_udf(
        df.sparkSession, round_trip_batch, return_type, ENCODED_BYTES
    )
    return df.withColumn(output, round_trip_udf(utf8_bytes(text_column)))


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a map of pair to (rank, merged id), lowest rank first, then leftmost."""
    lookup = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(lookup, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # One sentinel terminates both ends of the list, since index -1 wraps to the last element.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    while heap:
        merge, pos = heappop(heap)
        right_pos = next_pos[pos]
        if lookup((symbols[pos], symbols[right_pos])) is not merge:
            continue
        symbols[pos] = merged_id = merge[1]
        symbols[right_pos] = _TOMBSTONE
        before, after = prev_pos[pos], next_pos[right_pos]
        next_pos[pos], prev_pos[after] = after, pos
        if merge := lookup((symbols[before], merged_id)):
            heappush(heap, (merge, before))
        if merge := lookup((merged_id, symbols[after])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Codec(Encoder):
    """Batch BPE encoder and decoder for a single vocabulary."""

    def __init__(self, definition: dict):
        super().__init__(definition, self._encode_word)
        model = definition["model"]
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._is_byte_level = definition["decoder"] is not None
        to_bytes = _token_to_bytes if self._is_byte_level else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in {**vocab, **self.special}.items()
        }
        self._strings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._is_known = self._strings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids, offsets = from_list_array(ids)
        is_known = self._is_known[np.clip(flat_ids, -1, len(self._strings) - 1)]
        if not is_known.all():
            flat_ids = flat_ids[is_known]
            offsets = counts_to_offsets(is_known)[offsets]
        tokens = to_list_array(self._strings.take(flat_ids), offsets)
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_word(self, word: str) -> list[int]:
        symbols = map(self._ids.get, [*word[:-1], word[-1:] + self._word_end])
        return merge_symbols(
            [symbol for symbol in symbols if symbol is not None], self._merges
        )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return a codec cached per Python worker, so tasks reuse it and its word cache."""
    return Codec(json.loads(definition))


def _broadcast_validated_definition(df: DataFrame, path: str) -> Broadcast:
    broadcast = broadcast_definition(df.sparkSession, path)
    definition = json.loads(broadcast.value)
    model = definition["model"]
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    unsupported = {model.get("type", "BPE"), decoder["type"]} - {"BPE", "ByteLevel"}
    unsupported.update(filter(model.get, _UNSUPPORTED_OPTIONS))
    if unsupported:
        raise ValueError(
            f"{path} uses what this encoder lacks: {', '.join(sorted(unsupported))}"
        )
    return broadcast


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(BYTE_TO_UNICODE.find, token))
    return token.encode() if -1 in byte_values else bytes(byte_values)
