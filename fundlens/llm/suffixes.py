"""Task-local steps of the depth-limited suffix sort; see ``repeats``."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fundlens.llm.arrays import (
    PREFIX_MASKS,
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
)
from fundlens.llm.tasks import slices_by_weight

_SLICE_BYTES = 32 * 1024


class SuffixRuns(NamedTuple):
    """Runs of ``count`` consecutive suffixes that share an anchor, in the text at index ``text``.

    The anchor starts ``lead`` bytes into the ``first`` suffix, and ``digit`` is its hash.
    """

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    digit: np.ndarray


def anchored_runs(texts: Sequence[bytes], width: int) -> Iterator[SuffixRuns]:
    """Yield batches of runs giving the leading digit of every suffix of at least ``width`` bytes.

    A window's *anchor* is its minimizer: the substring of about a third of its width with the
    smallest hash, leftmost on ties (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). It
    depends only on the window's contents, so equal windows have equal anchors at equal offsets.
    """
    slice_origins = [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(0, len(text) - width + 1, _SLICE_BYTES)
    ]
    slices = [
        texts[index][start : start + _SLICE_BYTES + width - 1]
        for index, start in slice_origins
    ]
    lengths, slice_origins = np.array(list(map(len, slices)), np.int64), np.array(
        slice_origins, np.int64
    )
    for batch_slice in slices_by_weight(lengths, _SLICE_BYTES):
        hashes, anchors = _find_anchors(b"".join(slices[batch_slice]), width)
        offsets = counts_to_offsets(lengths[batch_slice])
        stops = offsets[1:] - width + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1]] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        slice_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < stops[slice_ids]
        first = boundaries[:-1][in_bounds]
        slice_ids = slice_ids[in_bounds]
        text, start = slice_origins[batch_slice][slice_ids].T
        anchor = anchors[first]
        digit = hashes[anchor].view(np.int64)
        yield SuffixRuns(
            text,
            start + first - offsets[slice_ids],
            np.diff(boundaries)[in_bounds],
            anchor - first,
            digit,
        )


def _find_anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and the position of each window's anchor."""
    anchor_size = 2 ** (max(width // 3, 1).bit_length() - 1)
    hashes = (sliding_uint64(data) & PREFIX_MASKS[min(anchor_size, 8)]) * GOLDEN_GAMMA
    covered = 8
    while covered < anchor_size:
        hashes ^= hashes >> 29
        hashes = hashes[:-covered] * GOLDEN_GAMMA + hashes[covered:]
        covered *= 2

    position_mask = np.uint64(2 ** len(data).bit_length() - 1)
    sliding_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = width - anchor_size + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered += step
    return hashes, (sliding_min[: len(data) - width + 1] & position_mask).view(np.int64)


def find_tied_suffixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the starts of suffixes whose first ``depth`` bytes match another in the same bucket.

    Uses a most-significant-digit radix sort with eight-byte digits. Each pass sorts only the groups
    that differ in the current digit, and singleton groups are dropped immediately.
    """
    order = np.argsort(buckets)
    starts, is_group_start = _drop_singletons(
        starts[order], np.diff(buckets[order], prepend=-1) != 0
    )
    blocks = sliding_uint64(data)
    for offset in range(0, depth, 8):
        digits = blocks[offset:][starts] & PREFIX_MASKS[min(depth - offset, 8)]
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if len(mismatches):
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[mismatches]] = True
            unsorted = np.flatnonzero(is_split[group_ids])
            order = unsorted[
                np.lexsort((digits[unsorted].byteswap(), group_ids[unsorted]))
            ]
            starts[unsorted], digits[unsorted] = starts[order], digits[order]
            is_group_start[1:] |= digits[1:] != digits[:-1]
            starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop groups with a single suffix. ``is_group_start`` marks the first suffix of each group."""
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[is_tied], is_group_start[is_tied]
