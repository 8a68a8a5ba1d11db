"""A forest of random-projection trees over one shard of vectors; see ``neighbours``."""

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from heapq import heappop, heappush
from itertools import islice

import numpy as np

_CALIBRATION_QUERIES = 100


@dataclass
class Forest:
    """Trees that recursively bisect ``vectors`` by projecting onto the line through two pivots.

    The first ``trees`` nodes are the roots. Node ``n`` covers the rows ``members[start:end]`` for
    ``start, end = extents[n]``. ``children[n]`` is 0 for a leaf; otherwise it is the left child,
    and the next node is the right child. Rows go left if their projection onto the line through
    the pivot rows ``poles[n]`` is at most ``offsets[n]``, and right otherwise.
    """

    ids: np.ndarray
    vectors: np.ndarray
    trees: int
    members: np.ndarray
    extents: np.ndarray
    children: np.ndarray
    poles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, num_trees: int, leaf_size: int
    ) -> "Forest":
        """Build a forest whose leaves have at most ``leaf_size`` rows or only identical vectors."""
        rng = np.random.default_rng(0)
        num_rows = len(ids)
        vectors_f64 = vectors.astype(np.float64)
        members = np.concatenate(
            [rng.permutation(num_rows) for _ in range(num_trees)]
        ).astype(np.int32)
        extents = [
            (tree * num_rows, (tree + 1) * num_rows) for tree in range(num_trees)
        ]
        splits = []
        for start, end in extents:
            rows = members[start:end]
            split = _split(vectors_f64, rows, rng) if len(rows) > leaf_size else None
            if split is None:
                splits.append((0, (0, 0), 0.0))
                continue
            pivots, offset, is_left = split
            middle = start + int(is_left.sum())
            rows[:] = np.concatenate([rows[is_left], rows[~is_left]])
            splits.append((len(extents), pivots, offset))
            extents += [(start, middle), (middle, end)]
        node_arrays = map(np.array, (extents, *zip(*splits, strict=True)))
        return cls(ids, vectors, num_trees, members, *node_arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialise a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialise the forest in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of every leaf in every tree, in best-first order.

        All trees share one priority queue. A branch's priority is the sum of the squared distances
        from the query to the hyperplanes that must be crossed to reach it.
        """
        queue = [(0.0, root) for root in range(self.trees)]
        nodes = self._nodes
        while queue:
            priority, node = heappop(queue)
            child, normal, offset, rows = nodes[node]
            while child:
                margin = float(normal.dot(query)) - offset
                heappush(queue, (priority + margin * margin, child + (margin <= 0)))
                child, normal, offset, rows = nodes[child + (margin > 0)]
            yield rows

    def search(
        self, query_id: int, query: np.ndarray, count: int, visits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``count`` approximate nearest neighbours.

        Searches ``visits`` leaves, or more if they contain too few candidates.
        """
        leaves = self.leaves(query)
        is_candidate = np.zeros(len(self.ids), bool)
        while leaf_batch := list(islice(leaves, visits)):
            is_candidate[np.concatenate(leaf_batch)] = True
            rows, distances = self._nearest(
                query_id, query, np.flatnonzero(is_candidate), count
            )
            if len(rows) == count or is_candidate.all():
                break
        return self.ids[rows], distances

    def calibrate(self, count: int, target_recall: float) -> tuple[int, float]:
        """Return the number of leaf visits needed for ``target_recall``, and the recall achieved.

        Recall is measured against brute force, using a sample of the shard's own rows as queries.
        """
        all_rows = np.arange(len(self.ids))
        visits_needed = []
        for row in np.random.default_rng(1).permutation(all_rows)[
            :_CALIBRATION_QUERIES
        ]:
            query = self.vectors[row].astype(np.float64)
            missing = set(
                self._nearest(self.ids[row], query, all_rows, count)[0].tolist()
            )
            for visits, rows in enumerate(self.leaves(query), start=1):
                found = missing.intersection(rows.tolist())
                visits_needed += [visits] * len(found)
                missing -= found
                if not missing:
                    break
        visit_counts = np.array(visits_needed or [1])
        visits = max(
            int(np.quantile(visit_counts, target_recall, method="higher")),
            2 * self.trees,
        )
        return visits, float(np.mean(visit_counts <= visits))

    def _nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank by exact distance, deduplicating by id and breaking ties by the smaller id."""
        rows = rows[self.ids[rows] != query_id]
        differences = self.vectors[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        if self._has_unique_ids and len(rows) > count:
            within_cutoff = distances <= np.partition(distances, count)[count]
            rows = rows[within_cutoff]
            distances = distances[within_cutoff]
        order = np.lexsort((self.ids[rows], distances))
        _, first_indices = np.unique(self.ids[rows[order]], return_index=True)
        top_k = order[np.sort(first_indices)[:count]]
        return rows[top_k], distances[top_k]

    @cached_property
    def _has_unique_ids(self) -> bool:
        return len(np.unique(self.ids)) == len(self.ids)

    @cached_property
    def _nodes(self) -> list[tuple]:
        splits = zip(
            self.children.tolist(), self.poles, self.offsets.tolist(), strict=True
        )
        return [
            (
                child,
                child and _split_direction(self.vectors, pivots),
                offset,
                self.members[start:end],
            )
            for (child, pivots, offset), (start, end) in zip(
                splits, self.extents, strict=True
            )
        ]


def _split_direction(vectors: np.ndarray, pivots) -> np.ndarray:
    direction = vectors[pivots[0]].astype(np.float64) - vectors[pivots[1]]
    return direction / (np.sqrt(direction.dot(direction)) or 1)


def _split(
    vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> tuple | None:
    """Return the pivots, offset and left-child mask of a median split, or None if none is found."""
    points = vectors[rows]
    pivot_idx = rng.integers(len(rows))
    pivot_candidates = np.flatnonzero((points != points[pivot_idx]).any(axis=1))
    if not len(pivot_candidates):
        return None
    pivots = (
        rows[pivot_idx],
        rows[pivot_candidates[rng.integers(len(pivot_candidates))]],
    )
    projections = points @ _split_direction(vectors, pivots)
    sorted_projections = np.sort(projections)
    split_candidates = np.flatnonzero(sorted_projections[1:] > sorted_projections[:-1])
    if not len(split_candidates):
        return None
    split_idx = split_candidates[np.abs(split_candidates + 1 - len(rows) / 2).argmin()]
    return (
        pivots,
        (sorted_projections[split_idx] + sorted_projections[split_idx + 1]) / 2,
        projections <= sorted_projections[split_idx],
    )
