"""NumPy helpers for ragged arrays, stored as a flat values array plus offsets."""

import numpy as np
import pyarrow as pa

# Odd constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset. Use ``PREFIX_MASKS`` to keep fewer bytes."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def arrow_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
