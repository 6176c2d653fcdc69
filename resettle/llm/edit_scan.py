"""Find word pairs at edit distance 1 in a sorted list, using dynamic programming.

Each word is compared with the words after it. A row of the edit distance matrix corresponds to a prefix of
the candidate word, so consecutive candidates reuse the rows for their common prefix. Once every cell in a
row exceeds 1, all words with that prefix are pruned. Only the diagonal and its two neighbours can be within
one edit, so each row is a band of three cells. The scans for all words are vectorized with numpy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from resettle.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, ragged_range
from resettle.llm.text import raw_bytes

# Number of padding slots between words; padding matches no character. A word's matrix rows use
# the same layout, and its scan can run two characters past its end.
_GAP = 3


def find_single_edit_pairs(
    words: pa.Array, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the word pairs within each block that differ by one inserted, deleted or substituted code point.

    ``words`` is a concatenation of blocks, each sorted and free of duplicates and empty words.
    ``is_block_start`` marks the first word of each block. Returns the index of each pair's earlier word,
    the index of its later word, and the length of their common prefix.
    """
    chars, starts, lengths = _lay_out(words)
    lcp = _common_prefix_lengths(chars, starts, is_block_start)

    # Flatten the list into scan steps: one per character after a word's common prefix with the previous word.
    n_steps = lengths - lcp
    step_offsets = sizes_to_offsets(n_steps)
    step_to_word = sizes_to_parent_indices(n_steps)
    depths = ragged_range(lcp + 1, n_steps)
    step_chars = chars[starts[step_to_word] + depths - 1]
    is_word_end = depths == lengths[step_to_word]
    skip_pointers = _range_ends(depths, step_offsets[step_to_word + 1])
    block_ends = np.append(np.flatnonzero(is_block_start), len(words))[
        np.cumsum(is_block_start)
    ]

    # Each scan starts from its own word. Compared with its own prefixes, every row is (1, 0, 1).
    subdiagonal, diagonal, superdiagonal = (
        np.full(len(chars), cell, np.int8) for cell in (1, 0, 1)
    )
    scans = np.arange(len(words))
    cursors = step_offsets[1:]
    stops = step_offsets[block_ends]
    prefix_lengths = lengths
    pairs = [np.zeros((3, 0), np.int64)]
    while (active := cursors < stops).any():
        scans = scans[active]
        cursors = cursors[active]
        stops = stops[active]
        prefix_lengths = prefix_lengths[active]
        depth, char = depths[cursors], step_chars[cursors]
        prefix_lengths = np.minimum(prefix_lengths, depth - 1)
        row = starts[scans] + depth

        previous_diagonal = diagonal[row - 1]
        sub_cost = np.minimum(
            subdiagonal[row - 1] + (char != chars[row - 2]), previous_diagonal + 1
        ).clip(max=2)
        diag_cost = (previous_diagonal + (char != chars[row - 1])).clip(max=2)
        super_cost = np.minimum(
            superdiagonal[row - 1] + (char != chars[row]), diag_cost + 1
        ).clip(max=2)
        subdiagonal[row], diagonal[row], superdiagonal[row] = (
            sub_cost,
            diag_cost,
            super_cost,
        )

        within_one_edit = (sub_cost < 2) | (diag_cost < 2) | (super_cost < 2)
        candidates = np.flatnonzero(within_one_edit & is_word_end[cursors])
        length_diff = lengths[scans[candidates]] - depth[candidates]
        distance = np.select(
            [length_diff == -1, length_diff == 0, length_diff == 1],
            [sub_cost[candidates], diag_cost[candidates], super_cost[candidates]],
            2,
        )
        if len(matches := candidates[distance == 1]):
            pairs.append(
                np.stack(
                    (
                        scans[matches],
                        step_to_word[cursors[matches]],
                        prefix_lengths[matches],
                    )
                )
            )
        cursors = np.where(within_one_edit, cursors + 1, skip_pointers[cursors])
    earlier_indices, later_indices, prefix_lengths = np.concatenate(pairs, axis=1)
    return earlier_indices, later_indices, prefix_lengths


def _lay_out(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat code point array with -1 padding around each word, plus each word's start offset and length."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(lengths + _GAP) + _GAP
    chars = np.full(offsets[-1], -1, np.int32)
    code_points = raw_bytes(words)[0].tobytes().decode().encode("utf-32-le")
    chars[ragged_range(offsets[:-1], lengths)] = np.frombuffer(code_points, "<i4")
    return chars, offsets[:-1], lengths


def _common_prefix_lengths(
    chars: np.ndarray, starts: np.ndarray, is_block_start: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each word and the previous word in its block."""
    lcp = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(~is_block_start)
    while len(active):
        current_chars = chars[starts[active] + lcp[active]]
        active = active[
            (current_chars == chars[starts[active - 1] + lcp[active]])
            & (current_chars >= 0)
        ]
        lcp[active] += 1
    return lcp


def _range_ends(depths: np.ndarray, next_word_steps: np.ndarray) -> np.ndarray:
    """For each step, find the first later step that does not share its prefix, using pointer jumping."""
    ends = next_word_steps.copy()
    active = np.arange(len(depths))
    padded_depths = np.append(depths, 0)
    while len(active := active[padded_depths[ends[active]] > depths[active]]):
        ends[active] = ends[ends[active]]
    return ends
