"""Mergeable Misra-Gries summaries for finding heavy hitters (Agarwal et al., 2012).

A summary with ``capacity`` counters underestimates any key's count by at most
``total_count / (capacity + 1)``, regardless of merge order. It therefore retains every key that reaches
a threshold, provided its capacity exceeds ``total_count / threshold``.
"""

from typing import NamedTuple

import numpy as np


class Summary(NamedTuple):
    """Sorted keys and estimated counts. A true count exceeds its estimate (0 if absent) by at most ``error``."""

    keys: np.ndarray = np.zeros(0, np.int64)
    counts: np.ndarray = np.zeros(0, np.int64)
    error: int = 0

    def merge(self, other: "Summary", capacity: int) -> "Summary":
        """Sum the counters by key, then decrement them equally so that at most ``capacity`` remain positive.

        The keys of ``other`` may be unsorted and contain duplicates.
        """
        keys, key_indices = np.unique(
            np.concatenate((self.keys, other.keys)), return_inverse=True
        )
        counts = np.zeros(len(keys), np.int64)
        np.add.at(
            counts,
            key_indices,
            np.concatenate((self.counts, other.counts), dtype=np.int64),
        )
        decrement = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        keep_mask = counts > decrement
        return Summary(
            keys[keep_mask],
            counts[keep_mask] - decrement,
            self.error + other.error + decrement,
        )

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the candidate keys whose true count could be at least ``threshold``."""
        if self.error >= threshold:
            raise ValueError(
                f"a summary that errs by {self.error} may have lost keys that occur {threshold} times"
            )
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key occurring at least ``threshold`` times in ``total_count`` items."""
    return total_count // threshold + 1
