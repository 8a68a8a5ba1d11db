"""Shared tokenisation utilities: tokenizer file loading and cached word encoding."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundlens.llm.arrays import counts_to_offsets, to_list_array
from fundlens.llm.text_rules import (
    LATIN,
    make_latin_splitter,
    to_byte_level,
    make_word_splitter,
)
from fundlens.sources.files import Location

ENCODED_BYTES = 6 * 1024 * 1024
CACHE_SIZE = 340_000

_MAX_CACHE_KEY_LENGTH = 64
_END_OF_CHUNK = -1
_CHUNK_BOUNDARY = re.compile(rb"(?<=[!-~])(?= )")
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{directory}/{filename}"


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast tokenizer JSON from a local path or URI (a few megabytes regardless of corpus size)."""
    definition = (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    for token in json.loads(definition)["added_tokens"]:
        if any(map(token.get, _MATCHING_OPTIONS)) or re.search(r"\s", token["content"]):
            raise ValueError(
                f"{path} has a special token that is not plain text: {token}"
            )
    return spark.sparkContext.broadcast(definition)


def pack_ids(ids: Iterable[int]) -> bytes:
    """Serialise token ids as 32-bit integers."""
    return array("i", ids).tobytes()


class BoundedCache(dict):
    """A size-bounded cache that memoises a function's results for short keys.

    When full, it evicts the newest quarter of its entries, since frequent words tend to appear early.
    """

    def __init__(self, function: Callable, size: int = CACHE_SIZE):
        self._function, self._size = function, size

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= self._size:
            for _ in range(self._size // 4 + 1):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Encoder:
    """Encodes texts as token ids using a per-word encoding function.

    Texts are split into chunks at spaces that no token can span. Each distinct chunk in a sub-batch
    is encoded once, with all plain Latin chunks handled in a single pass. Frequent words are cached.
    """

    def __init__(self, definition: dict, encode_word: Callable[[str], list[int]]):
        self.special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = split_words = make_word_splitter(definition)
        self._latin_words = make_latin_splitter(definition)
        self._word_ids = encode_word
        self._ids_of = BoundedCache(self._packed_ids).__getitem__
        separate_words = split_words("a") + split_words("b")
        self._drops_spaces = all(
            split_words(f"a{space}b") == separate_words for space in " \t\n\v\f\r"
        )
        pre_tokenizer = definition["pre_tokenizer"] or {}
        self._spaces_lead = (
            pre_tokenizer.get("use_regex") and not definition["normalizer"]
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each UTF-8 text."""
        chunks = self._chunks(texts)
        dict_encoded = chunks.flatten().view(pa.binary()).dictionary_encode()
        is_plain = self._is_plain(dict_encoded.dictionary)
        plain_chunks, other_chunks = (
            dict_encoded.dictionary.filter(mask) for mask in (is_plain, ~is_plain)
        )
        lookup_table = pa.concat_arrays(
            [self._encode_together(plain_chunks), self._encode_each(other_chunks)]
        )
        lookup_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_chunks) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = lookup_table.take(lookup_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def _chunks(self, texts: list[bytes]) -> pa.ListArray:
        if self._drops_spaces:
            return pc.ascii_split_whitespace(
                pa.array(texts, pa.binary()).view(pa.string())
            )
        chunks = [
            _CHUNK_BOUNDARY.split(text) if self._spaces_lead else [text]
            for text in texts
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    def _is_plain(self, chunks: pa.Array) -> np.ndarray:
        if not (self._drops_spaces and self._latin_words):
            return np.zeros(len(chunks), bool)
        is_plain = pc.match_substring_regex(chunks.view(pa.string()), f"^[{LATIN}]*$")
        for special_token in self.special:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, special_token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_together(self, chunks: pa.Array) -> pa.ListArray:
        text = b" ".join([*chunks.to_numpy(zero_copy_only=False), b""]).decode()
        ids = np.frombuffer(
            b"".join(map(self._ids_of, text and self._latin_words(text))), np.int32
        )
        ends = np.flatnonzero(ids == _END_OF_CHUNK)
        return to_list_array(
            ids[ids != _END_OF_CHUNK], np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        packed = list(map(self._ids_of, chunks.to_numpy(zero_copy_only=False)))
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), counts_to_offsets(token_counts)
        )

    def _packed_ids(self, item: str | bytes) -> bytes:
        """Return packed ids for a Latin splitter word or space (``str``) or a whole chunk (``bytes``)."""
        if isinstance(item, str):
            ids = (
                [_END_OF_CHUNK] if item == " " else self._word_ids(to_byte_level(item))
            )
            return pack_ids(ids)
        packed = []
        for part in self._at_special.split(item.decode("utf-8", "replace")):
            if part in self.special:
                packed.append(pack_ids([self.special[part]]))
            elif part:
                packed += (pack_ids(self._word_ids(word)) for word in self._words(part))
        return b"".join(packed)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encoder:
    """Return an encoder, cached per worker, that delegates each word to the ``tokenizers`` library."""
    tokenize = Tokenizer.from_str(definition).model.tokenize
    return Encoder(
        json.loads(definition), lambda word: [token.id for token in tokenize(word)]
    )
