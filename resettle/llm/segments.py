"""Content-defined segmentation that co-locates duplicate substrings, and a suffix array search to find them.

A *window* is a substring of the target length. Its *anchor* (minimizer) is the substring with the lowest hash
among those starting in its first ``span`` bytes, so identical windows have the same anchor at the same offset.
A *segment* is a run of windows that share an anchor, and its ``lead`` is the anchor's offset within the segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from resettle.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    ragged_range,
    factorize_rows,
)
from resettle.llm.suffix_array import prefix_classes, suffix_array
from resettle.llm.text import raw_bytes

# Windows per chunk when selecting anchors. The low bits of an anchor's rank store its position in the chunk.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Segmenter:
    """Executor-side segmentation and duplicate search for windows of ``length`` bytes."""

    length: int

    @property
    def width(self) -> int:
        """The number of bytes per suffix array symbol, e.g. 16 for 400-byte windows."""
        return max(1, math.isqrt(2 * self.length // 3))

    @property
    def span(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.width**2

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each segment's source row index and its ``key``, ``start``, ``size``, ``lead`` and ``copies``.

        Periodic text produces consecutive identical segments, which are run-length encoded using ``copies``.
        """
        data, offsets = raw_bytes(texts)
        runs = [np.zeros((4, 0), np.int64), *self._anchor_runs(data)]
        starts, ends, anchors, keys = np.concatenate(runs, axis=1)
        # Anchors were computed over the concatenated texts, so clip each run to the text containing its anchor.
        rows = np.searchsorted(offsets, anchors, "right") - 1
        starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
            ends, offsets[rows + 1]
        )
        is_valid = ends - starts >= self.length
        rows, starts, ends, anchors, keys = (
            column[is_valid] for column in (rows, starts, ends, anchors, keys)
        )

        is_first_copy = np.ones(len(rows), bool)
        view = memoryview(data)
        for i in np.flatnonzero((keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])):
            is_first_copy[i + 1] = (
                view[starts[i] : ends[i]].tobytes()
                != view[starts[i + 1] : ends[i + 1]].tobytes()
            )
        first_copies = np.flatnonzero(is_first_copy)
        columns = {
            "key": keys,
            "start": starts - offsets[rows],
            "size": ends - starts,
            "lead": anchors - starts,
        }
        copies = np.diff(first_copies, append=len(rows))
        return rows[first_copies], {
            name: column[first_copies] for name, column in columns.items()
        } | {"copies": copies}

    def _anchor_runs(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the start, end, anchor position and anchor hash of each run of windows that share an anchor."""
        anchor_size = self.length - self.span + 1
        chunk_size = min(len(data), _STRIDE + self.length - 1)
        powers = np.cumprod(np.full(chunk_size, GOLDEN_RATIO_64))
        inverses = (
            np.cumprod(
                np.full(chunk_size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
            )
            * GOLDEN_RATIO_64
        )
        positions = np.arange(chunk_size, dtype=np.uint64)
        prefix_sums = np.zeros(chunk_size + 1, np.uint64)
        for base in range(0, len(data) - self.length + 1, _STRIDE):
            chunk = data[base : base + chunk_size]
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
            n_anchors = len(chunk) - anchor_size + 1
            hashes = (
                prefix_sums[anchor_size : len(chunk) + 1] - prefix_sums[:n_anchors]
            ) * inverses[:n_anchors]
            min_ranks = (hashes & ~_POSITION_MASK) | positions[:n_anchors]
            covered = 1
            while step := min(covered, self.span - covered):
                min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
                covered = covered + step
            starts = np.append(0, np.flatnonzero(min_ranks[1:] != min_ranks[:-1]) + 1)
            ends = np.append(starts[1:], len(min_ranks)) + self.length - 1
            anchors = (min_ranks[starts] & _POSITION_MASK).view(np.int64)
            yield np.stack(
                (
                    base + starts,
                    base + ends,
                    base + anchors,
                    hashes[anchors].view(np.int64),
                )
            )

    def search(self, segments: pa.Table) -> pa.Table:
        """Return ``digest`` and ``spans`` for each segment that shares windows with another or with its own copies.

        At most two copies of each segment are added to the suffix array.
        """
        n_distinct = len(segments)
        segments = pa.concat_tables(
            [segments, segments.filter(segments["copies"].to_numpy() > 1)]
        )

        data, offsets, n_windows = self._lay_out(
            segments["content"].to_pylist(), segments["lead"].to_numpy()
        )
        is_window_start = np.zeros(len(data), bool)
        is_window_start[ragged_range(offsets, n_windows)] = True
        is_repeated = self._repeated(data, is_window_start)

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        starts, stops, rows = np.stack((starts, stops, rows))[:, rows < n_distinct]
        spans = [starts - offsets[rows], stops - offsets[rows] + self.length - 1]
        matched_rows, n_spans = np.unique(rows, return_counts=True)
        spans = to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), n_spans
        )
        return pa.table(
            {"digest": segments["digest"].take(matched_rows), "spans": spans}
        )

    def _lay_out(
        self, contents: list[bytes], anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the segments and return the buffer with each segment's offset and window count.

        Padding aligns every anchor to a symbol boundary, so identical windows split into symbols the same way.
        """
        sizes = np.array([len(content) for content in contents], np.int64)
        left_pad = -anchor_offsets % self.width
        right_pad = -(left_pad + sizes) % self.width
        margin = bytes(3 * self.width)
        padded = (
            bytes(a) + content + bytes(b)
            for a, content, b in zip(left_pad.tolist(), contents, right_pad.tolist())
        )
        offsets = (
            len(margin) + sizes_to_offsets(left_pad + sizes + right_pad)[:-1] + left_pad
        )
        return (
            np.frombuffer(b"".join((margin, *padded, margin)), np.uint8),
            offsets,
            sizes - self.length + 1,
        )

    def _repeated(self, data: np.ndarray, is_window_start: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions of windows that occur more than once.

        A window consists of a core of whole symbols plus a few unaligned bytes on either side. The suffix
        array groups identical cores, leaving only the unaligned bytes to compare.
        """
        width = self.width
        n_core = (self.length - self.width + 1) // self.width
        n_unaligned = self.length - n_core * width
        symbols = factorize_rows(data.reshape(-1, width))
        order = suffix_array(symbols)
        classes = prefix_classes(symbols, order, n_core)
        is_shared = np.bincount(classes)[classes] > 1
        cores = order[is_shared] * width
        labels = classes[is_shared].astype(np.uint32).view(np.uint8).reshape(-1, 4)

        is_repeated = np.zeros(len(data), bool)
        for n_head in range(width):
            is_valid = is_window_start[cores - n_head]
            starts = cores[is_valid] - n_head
            head = sliding_window_view(data, n_head)[starts]
            tail = sliding_window_view(data, n_unaligned - n_head)[
                starts + n_head + n_core * width
            ]
            window_ids = factorize_rows(np.hstack((labels[is_valid], head, tail)))
            is_repeated[starts[np.bincount(window_ids)[window_ids] > 1]] = True
        return is_repeated
