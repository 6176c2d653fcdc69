"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a histogram of lengths.

1. Split the large items, longest first, into equal-count groups and round each up to its group's maximum length.
2. Solve a linear program over these few sizes to find how many bins use each feasible configuration.
3. Replace the rounded items with the actual items.
4. Pack the small items, and the few left over from rounding down the LP solution, using best-fit decreasing.

Items are identified only by rank, with 0 for the longest. Bins with identical contents are run-length
encoded, so planning time and plan size depend on the capacity but not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Small-item thresholds to try in order: 1/3, 1/4 and 1/8 of the bin capacity.
_SMALL_DIVISORS = (3, 4, 8)

# The LP solver stops when no configuration could save this fraction of the bins, or at the search limit per size.
_TOLERANCE = 1e-4
_SEARCHES_PER_SIZE = 4


class PackingPlan(NamedTuple):
    """Segments of equal-length items, sorted by ``first_ranks``, each assigned to consecutive bins from a fixed offset."""

    n_bins: int
    first_ranks: np.ndarray
    first_bins: np.ndarray
    per_bin: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin index and its offset within that bin."""
        segments = np.searchsorted(self.first_ranks, ranks, "right") - 1
        relative_bins, slots = np.divmod(
            ranks - self.first_ranks[segments], self.per_bin[segments]
        )
        return (
            self.first_bins[segments] + relative_bins,
            self.offsets[segments] + slots * self.lengths[segments],
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int = 256
) -> PackingPlan:
    """Build a packing plan from a length histogram, approximately minimizing the number of bins.

    Treating more items as large lets the LP optimize more of them, but increases rounding loss. The small-item
    threshold is therefore lowered only while a plan wastes more than rounding would, and the best plan is returned.

    Args:
        histogram: Item count by length, for lengths from 1 to ``capacity``.
        capacity: Maximum total length of the items in a bin.
        n_groups: Number of groups to split the large items into. Rounding costs about half a bin per
            group's worth of items, and LP solve time is cubic in this number.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    lower_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    plans = []
    for divisor in _SMALL_DIVISORS:
        plans.append(
            _plan_by_grouping(histogram, capacity, n_groups, capacity // divisor)
        )
        if (plans[-1].n_bins - lower_bound) * 2 * n_groups <= lower_bound:
            break
    return min(plans, key=lambda plan: plan.n_bins)


def _plan_by_grouping(
    histogram: Mapping[int, int], capacity: int, n_groups: int, max_small_length: int
) -> PackingPlan:
    state = _PackingState(histogram, capacity)
    n_full = histogram.get(capacity, 0)
    n_large = sum(
        n for length, n in histogram.items() if max_small_length < length < capacity
    )

    # Merge groups that round to the same length into one size class.
    first_rank_by_size = {}
    for group in range(n_groups if n_large else 0):
        rank = n_full + group * n_large // n_groups
        first_rank_by_size.setdefault(state.length_of(rank), rank)
    next_ranks = list(first_rank_by_size.values())
    end_ranks = [*first_rank_by_size.values(), n_full + n_large][1:]

    if first_rank_by_size:
        configurations, bin_counts = solve_configurations(
            np.array(list(first_rank_by_size)),
            np.subtract(end_ranks, next_ranks),
            capacity,
        )
        for configuration, bin_count in zip(configurations.tolist(), bin_counts):
            size_counts = [
                (size_idx, n) for size_idx, n in enumerate(configuration) if n
            ]
            n_bins = min(
                int(bin_count + 1e-6),
                *(
                    (end_ranks[size_idx] - next_ranks[size_idx]) // n
                    for size_idx, n in size_counts
                ),
            )
            state.substitute(
                [
                    next_ranks[size_idx] + slot * n_bins
                    for size_idx, n in size_counts
                    for slot in range(n)
                ],
                n_bins,
            )
            for size_idx, n in size_counts:
                next_ranks[size_idx] += n * n_bins
    for start, end in (
        (0, n_full),
        *zip(next_ranks, end_ranks),
        (n_full + n_large, sum(histogram.values())),
    ):
        state.best_fit(start, end)
    return state.plan()


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of counts by size) and fractional bin counts that meet demand in the fewest bins.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): instead of enumerating all
    configurations, it generates new ones whenever the known ones cannot improve the solution.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    bin_counts = basis_inverse @ demands
    for _ in range(_SEARCHES_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        gains = candidates @ dual_prices - 1
        if gains.max() < _TOLERANCE:
            break
        min_gain = max(_TOLERANCE, gains.max() / 8)
        while gains[entering := gains.argmax()] >= min_gain:
            nonzero = np.flatnonzero(candidates[entering])
            direction = basis_inverse[:, nonzero] @ candidates[entering, nonzero]
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(bin_counts), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bin_counts = (bin_counts - ratios[leaving] * direction).clip(min=0)
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                candidates[entering],
                pivot_row,
                ratios[leaving],
            )
            gains = gains - gains[entering] * (candidates @ pivot_row)
    return basis, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    best_choice = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity - step + 1, step):
        capacities = np.arange(start, min(start + step, capacity - step + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(min=0)
        best_choice[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_choice[capacities] >= 0)):
        size_indices = best_choice[capacities[active]]
        configurations[active, size_indices] += 1
        capacities[active] -= sizes[size_indices]
    return configurations


class _PackingState:
    """Tracks the item segments placed so far and the runs of bins with free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity, self._n_bins = capacity, 0
        self._lengths = sorted(histogram, reverse=True)
        self._ends = list(accumulate(histogram[length] for length in self._lengths))
        self._stretches: list[tuple[int, int, int, int, int]] = []
        # One (free_space, first_bin, n_bins) tuple per run, kept sorted.
        self._runs: list[tuple[int, int, int]] = []

    def length_of(self, rank: int) -> int:
        """Return the length of the item with the given rank."""
        return self._lengths[bisect_right(self._ends, rank)]

    def substitute(self, slot_ranks: list[int], n_bins: int) -> None:
        """Open ``n_bins`` bins and fill each slot with consecutive items, starting at its rank in ``slot_ranks``."""
        while n_bins > 0:
            run_length, offset = min(n_bins, *map(self._equally_long, slot_ranks)), 0
            first_bin = self._open(run_length)
            for rank in slot_ranks:
                self._stretches.append(
                    (rank, first_bin, 1, offset, self.length_of(rank))
                )
                offset += self.length_of(rank)
            self._offer(self._capacity - offset, first_bin, run_length)
            slot_ranks, n_bins = [
                rank + run_length for rank in slot_ranks
            ], n_bins - run_length

    def best_fit(self, rank: int, end: int) -> None:
        """Assign each item in ``[rank, end)`` to the fullest bin it fits in, opening a new bin if there is none."""
        while rank < end:
            length = self.length_of(rank)
            n_items = min(end - rank, self._equally_long(rank))
            if (best_run_idx := bisect_left(self._runs, (length,))) < len(self._runs):
                free_space, first_bin, n_bins = self._runs.pop(best_run_idx)
            else:
                free_space = self._capacity
                n_bins = max(1, n_items // (self._capacity // length))
                first_bin = self._open(n_bins)
            # A bin remains the best fit as long as it has space for another item of this length.
            per_bin = min(free_space // length, n_items)
            n_used = min(n_bins, n_items // per_bin)
            self._stretches.append(
                (rank, first_bin, per_bin, self._capacity - free_space, length)
            )
            self._offer(free_space - per_bin * length, first_bin, n_used)
            self._offer(free_space, first_bin + n_used, n_bins - n_used)
            rank += per_bin * n_used

    def plan(self) -> PackingPlan:
        """Build a packing plan from the items placed so far."""
        return PackingPlan(
            self._n_bins,
            *np.array(sorted(self._stretches), np.int64).reshape(-1, 5).T.copy(),
        )

    def _equally_long(self, rank: int) -> int:
        return self._ends[bisect_right(self._ends, rank)] - rank

    def _open(self, n_bins: int) -> int:
        self._n_bins += n_bins
        return self._n_bins - n_bins

    def _offer(self, free_space: int, first_bin: int, n_bins: int) -> None:
        if free_space and n_bins:
            insort(self._runs, (free_space, first_bin, n_bins))
