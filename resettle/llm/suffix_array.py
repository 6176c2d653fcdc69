"""Non-recursive, linear-time suffix array construction that groups suffixes by their Lyndon prefixes.

The algorithm is from U. Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction"
(CPM 2016).
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes. Symbols are small non-negative integers."""
    # Append a sentinel smaller than every symbol so a suffix sorts before longer suffixes that start with it.
    groups, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64) + 1, 0))
    return np.array(_emit_groups(groups, prev_smaller)[1:], np.int64)


def prefix_classes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Return a class id for each suffix in sorted order. Suffixes share an id if their first ``length`` symbols match."""
    padded = np.concatenate((symbols, np.full(length, -1)))
    matching = np.arange(1, len(order))
    for offset in range(length):
        matching = matching[
            padded[order[matching] + offset] == padded[order[matching - 1] + offset]
        ]
    is_class_start = np.ones(len(order), bool)
    is_class_start[matching] = False
    return np.cumsum(is_class_start) - 1


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's Lyndon prefix group and its previous smaller suffix (-1 if there is none).

    A group's id is its start index in the suffix array. Suffixes are initially grouped by first symbol, and
    groups are processed in descending order. Each member extends the prefix of its previous smaller suffix,
    which then moves to a new group immediately above its current one.
    """
    counts = np.bincount(symbols)
    groups = (np.cumsum(counts) - counts)[symbols].tolist()
    n = len(groups)
    sizes, prev_smaller = [0] * n, [-1] * n
    # Lazy deletion: a suffix stays in its former groups' lists and is skipped when they are processed.
    group_members: list[list[int] | None] = [None] * n
    for suffix, group in enumerate(groups):
        if sizes[group]:
            group_members[group].append(suffix)
        else:
            group_members[group] = [suffix]
        sizes[group] += 1

    def split_group(group: int, to_move: list[int]) -> None:
        if remaining := sizes[group] - len(to_move):
            new_group = group + remaining
            sizes[group], sizes[new_group], group_members[new_group] = (
                remaining,
                len(to_move),
                to_move,
            )
            for suffix in to_move:
                groups[suffix] = new_group

    for group in range(n - 1, 0, -1):
        members = group_members.pop()
        if members is None:
            continue
        extension_counts: dict[int, int] = {}
        for suffix in members:
            if groups[suffix] == group:
                prev = suffix - 1
                while prev >= 0 and groups[prev] >= group:
                    prev = prev_smaller[prev]
                if prev >= 0:
                    prev_smaller[suffix] = prev
                    extension_counts[prev] = extension_counts.get(prev, 0) + 1
        if len(extension_counts) == 1:
            split_group(groups[prev], [prev])
            continue
        # Prefixes with more extensions sort higher, so they must be split off first.
        by_count: list[dict[int, list[int]]] = [
            {} for _ in range(max(extension_counts.values(), default=0))
        ]
        for suffix, count in extension_counts.items():
            by_count[-count].setdefault(groups[suffix], []).append(suffix)
        for by_group in by_count:
            for old_group, to_move in by_group.items():
                split_group(old_group, to_move)
    return groups, prev_smaller


def _emit_groups(groups: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort within each group. Members differ only after their Lyndon prefix, where a smaller suffix starts.

    The array is scanned in ascending order, and each suffix induces the positions of those whose prefix ends just
    before it: the chain of previous smaller suffixes from its left neighbour, up to the first one already placed.
    """
    n = len(groups)
    order, next_free = [n - 1] * n, list(range(n))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while suffix >= 0 and (group := groups[suffix]) >= 0:
            order[next_free[group]] = suffix
            next_free[group] += 1
            groups[suffix] = -1
            suffix = prev_smaller[suffix]
    return order
