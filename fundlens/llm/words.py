"""Vectorised word tokenisation and hashing for batches of texts, with no per-word Python loop."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fundlens.llm.arrays import (
    PREFIX_MASKS,
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
    mix64,
    ranges,
)


class Words(NamedTuple):
    """Flattened per-word arrays for a batch of texts. ``counts`` holds each text's word count."""

    counts: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray
    hashes: np.ndarray


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace and compute a 64-bit hash of each whole word."""
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in texts]))

    blocks = sliding_uint64(joined)
    first_bytes = blocks[starts] & PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes - lengths.astype(np.uint64) * GOLDEN_GAMMA)

    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * ranges(1, extra_blocks)
    block = (
        blocks[starts[word_idx] + offsets]
        & PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(block + offsets.astype(np.uint64) * GOLDEN_GAMMA))
    return Words(
        np.diff(np.searchsorted(starts, text_starts)), lengths, first_bytes, hashes
    )
