"""Texts as bytes and words: column expressions, and their counterparts for Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from resettle.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    ragged_range,
    mix64,
    iter_bounded_slices,
)

# Tasks work on this much text at a time, so that the arrays derived from it stay in the CPU's cache.
_CHUNK_BYTES = 256 << 10


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    Percent-encoding hides all other letters from ``lower``, and is three times as fast as ``translate``.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.url_decode(F.lower(F.url_encode(text)))
    )


def null_to_empty(column: str) -> Column:
    """A string column with the empty string for null."""
    return F.coalesce(F.col(column), F.lit(""))


def byte_strings(texts: pa.Array) -> Iterator[bytes]:
    """Each text in UTF-8; null is empty."""
    for chunk in chunks(texts):
        yield from chunk.cast(pa.large_binary()).fill_null(b"").to_pylist()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text followed by the total."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def case_folded_bytes(texts: pa.Array, suffix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As ``raw_bytes``, with A-Z lower-cased and a suffix after each text."""
    kind = pa.large_binary()
    folded = pc.ascii_lower(texts).cast(kind).fill_null(b"")
    return raw_bytes(
        pc.binary_join_element_wise(
            folded, pa.scalar(suffix, kind), pa.scalar(b"", kind)
        )
    )


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """The texts in order, a few at a time. No text is cut."""
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for rows in iter_bounded_slices(
            pc.binary_length(part).fill_null(0).to_numpy(), _CHUNK_BYTES
        ):
            yield part[rows]


def not_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither a space nor one of the controls from tab to carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Which bytes are 0-9, a-z or part of a character beyond ASCII."""
    return (
        ((data >= 0x30) & (data <= 0x39))
        | ((data >= 0x61) & (data <= 0x7A))
        | (data >= 0x80)
    )


def byte_class(
    members: bytes, negated: bool = False
) -> Callable[[np.ndarray], np.ndarray]:
    """A test of which bytes are among ``members``, or which are not."""
    table = bytes((byte in members) != negated for byte in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(table), bool)


class Words:
    """The words of some texts, with A-Z lower-cased, numbered through from the first text to the last."""

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        # The spaces end each text's last word, and let eight bytes be read from any place in a word.
        self._data, bounds = case_folded_bytes(texts, b" " * 8)
        self._edges = np.flatnonzero(np.diff(is_word_byte(self._data), prepend=False))
        self.offsets = np.searchsorted(self._edges, bounds) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The number of the text that each of these words stands in."""
        return np.searchsorted(self.offsets, at, "right") - 1

    def left_before(self, is_stop: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """For each word, how many there are from it up to the next byte that is a stop, or to the end of its text."""
        after_stops = np.searchsorted(
            self._edges[::2], np.flatnonzero(is_stop(self._data))
        )
        bounds = np.sort(np.concatenate((self.offsets, after_stops)))
        return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(self))

    def strings(self, at: np.ndarray | None = None) -> pa.Array:
        """The words with these numbers, or all."""
        if not len(self):
            return pa.array([], pa.large_string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(2 * (np.arange(len(self)) if at is None else at))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        starts, ends = self._edges.reshape(-1, 2).T.copy()
        hashes = self._hash_eight(starts, ends)
        long = np.flatnonzero(ends - starts > 8)
        if len(long):
            n_more = (ends[long] - starts[long] - 1) // 8
            more = np.repeat(starts[long], n_more) + 8 * ragged_range(
                np.ones_like(long), n_more
            )
            parts = self._hash_eight(more, np.repeat(ends[long], n_more))
            hashes[long] = mix64(
                hashes[long] + np.add.reduceat(parts, sizes_to_offsets(n_more)[:-1])
            )
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of over ``size`` bytes, from 1 to 8, and a hash of that many of their first bytes.

        A stem does not hash like the word that is spelt the same.
        """
        at = np.flatnonzero(self._edges[1::2] - self._edges[::2] > size)
        starts = self._edges[2 * at]
        return at, ~self._hash_eight(starts, starts + size)

    def _hash_eight(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=1
        )
        left = (ends - starts).view(np.uint64)
        return mix64(
            (at_every_byte[starts] << (64 - 8 * np.minimum(left, 8)))
            + left * GOLDEN_RATIO_64
        )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word. The caller skips runs that span two texts."""
    n_runs = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:n_runs].copy()
    for later in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[later : later + n_runs]
    return hashes
