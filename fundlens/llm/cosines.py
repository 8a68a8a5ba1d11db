"""The comparisons of vectors that run inside a task; see ``descent``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fundlens.llm.arrays import from_list_array, arrow_to_matrix, matrix_to_arrow
from fundlens.llm.graphs import find_component_roots
from fundlens.llm.tasks import Batches
from fundlens.llm.vectors import l2_normalise

_PLANES_PER_CODE = 48


def hyperplane_hashes(seeds: range, vectors: pa.Array) -> pa.Array:
    """For each vector and seed, a number whose bits say on which side of random planes it lies."""
    values, bounds = from_list_array(vectors)
    lengths = np.diff(bounds)
    codes = np.zeros((len(vectors), len(seeds)), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        points = l2_normalise(values[bounds[rows, None] + np.arange(length)])
        for place, seed in enumerate(seeds):
            planes = np.random.default_rng(seed).standard_normal(
                (length, _PLANES_PER_CODE)
            )
            codes[rows, place] = (points @ planes > 0) @ (
                1 << np.arange(_PLANES_PER_CODE)
            )
    return matrix_to_arrow(codes)


def local_joins(
    threshold: float, offers: int, batch: pa.RecordBatch, hubs: np.ndarray
) -> Batches:
    """Introduce the members of each hub to each other, unless neither of a pair is ``fresh``.

    A member is offered everyone at the threshold or above, and in any case its best few.
    """
    values, bounds = from_list_array(batch["vector"])
    nodes = batch["node"].to_numpy()
    fresh = batch["fresh"].to_numpy(zero_copy_only=False)
    starts = hubs[:-1]
    shapes = np.column_stack([np.diff(hubs), np.diff(bounds)[starts]])
    for size, length in np.unique(shapes[shapes[:, 0] > 1], axis=0):
        alike = starts[(shapes == (size, length)).all(axis=1)]
        rows = alike[:, None] + np.arange(size)
        stacked = np.lib.stride_tricks.sliding_window_view(values, size * length)[
            bounds[alike]
        ]
        points = l2_normalise(stacked.reshape(-1, size, length))
        is_new = (fresh[rows][:, :, None] | fresh[rows][:, None, :]) & ~np.eye(
            size, dtype=bool
        )
        cosines = np.where(is_new, points @ points.transpose(0, 2, 1), -np.inf)
        bar = np.minimum(np.sort(cosines)[:, :, -min(offers, size), None], threshold)
        hub, one, other = np.nonzero(is_new & (cosines >= bar))
        pairs = {"node": nodes[rows[hub, one]], "other": nodes[rows[hub, other]]}
        yield pa.record_batch({**pairs, "cosine": cosines[hub, one, other]})


def count_links(threshold: float, batch: pa.RecordBatch, tiles: np.ndarray) -> Batches:
    """Compare the rows of a tile that ``ask`` with the others, and give counts rather than pairs.

    Each linked node gets the ``weight`` of its partners as ``links``, and a ``root`` that it
    reaches. A ``probe`` is counted only where it asks, as it meets everyone there.
    """
    for start, end in pairwise(tiles.tolist()):
        tile = batch[start:end]
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        asks, is_probe = (
            tile[name].to_numpy(zero_copy_only=False) for name in ("asks", "probe")
        )
        points = l2_normalise(arrow_to_matrix(tile["vector"]))
        left = np.flatnonzero(asks)
        right = np.flatnonzero(~asks)
        linked = (points[left] @ points[right].T >= threshold) & (
            nodes[left, None] != nodes[right]
        )
        links = np.zeros(len(tile), np.int64)
        links[left] = linked @ weights[right]
        links[right] = weights[left] @ linked * ~is_probe[right]
        one, other = np.nonzero(linked)
        root = nodes[find_component_roots(len(tile), left[one], right[other])]
        matters = (links > 0) | (root != nodes)
        yield pa.record_batch({"node": nodes, "links": links, "root": root}).filter(
            matters
        )
