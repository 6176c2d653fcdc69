"""Small numpy and Arrow routines that the operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers in which each bit depends on all the others."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For pieces of these sizes laid end to end, the piece that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger element gets a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a matrix from 0, comparing their bytes."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a column of non-null lists, and the size of each list."""
    lists = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return lists.flatten(), lists.value_lengths().to_numpy()


class KeySet:
    """Sorted, distinct 64-bit hashes, for lookups of which most miss."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        bits = min(26, len(keys).bit_length() + 5)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are keys, and the number of each one's key."""
        at = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        keys = np.searchsorted(self._keys, hashes[at]).clip(max=len(self._keys) - 1)
        found = self._keys[keys] == hashes[at]
        return at[found], keys[found]


class KeyIndex:
    """Sorted, distinct 64-bit hashes, for lookups of which many hit. Their first bits lead near the right place."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._n_keys = len(keys)
        self._firsts = np.searchsorted(
            keys >> self._shift, np.arange(1 << bits, dtype=np.uint64)
        ).astype(np.int32)
        self._keys = np.append(keys, ~np.uint64(0))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are keys, and the number of each one's key."""
        places = self._firsts[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        met = self._keys[places]
        behind = np.flatnonzero(met < hashes)
        while len(behind):
            places[behind] += 1
            met[behind] = self._keys[places[behind]]
            behind = behind[met[behind] < hashes[behind]]
        at = np.flatnonzero((met == hashes) & (places < self._n_keys))
        return at, places[at]
