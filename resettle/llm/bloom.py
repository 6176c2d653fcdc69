"""A pair of blocked Bloom filters for detecting possible duplicate hashes.

Each filter is an array of 64-bit blocks, and all bits for a hash fall in the same block. A lookup is therefore
a single comparison that also works in a join, and a filter can be halved by ORing its two halves together.
"""

import numpy as np

from resettle.llm.arrays import mix64

_BITS_PER_HASH = 4
_HASHES_PER_BLOCK = 4


def locate_bits(
    hashes: np.ndarray, n_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each hash in a filter of ``n_blocks`` blocks."""
    mixed = mix64(hashes)
    masks = np.zeros_like(mixed)
    for _ in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed & 63)
        mixed >>= 6
    return mixed.view(np.int64) % n_blocks, masks.view(np.int64)


class DuplicateBloomFilter:
    """Tracks possible duplicates: each hash is added to a seen-once filter and, if already there, to a seen-twice filter."""

    def __init__(self, expected_count: int):
        self._once = np.zeros(_required_blocks(expected_count), np.int64)
        self._twice = np.zeros_like(self._once)
        self._n_twice = 0

    def add(self, hashes: np.ndarray) -> None:
        """Add a batch of hashes to the filters."""
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        blocks, masks = locate_bits(unique_hashes, len(self._once))
        is_new_duplicate = ((counts > 1) | (self._once[blocks] & masks == masks)) & (
            self._twice[blocks] & masks != masks
        )
        np.bitwise_or.at(self._once, blocks, masks)
        np.bitwise_or.at(self._twice, blocks[is_new_duplicate], masks[is_new_duplicate])
        self._n_twice += int(is_new_duplicate.sum())

    def twice_seen(self) -> np.ndarray:
        """Return the seen-twice filter, folded down to the size required for its hash count."""
        n_blocks = min(_required_blocks(self._n_twice), len(self._twice))
        return np.bitwise_or.reduce(self._twice.reshape(-1, n_blocks))


def _required_blocks(n_hashes: int) -> int:
    """Return a power-of-two block count that keeps the false positive rate below about 0.5%."""
    return 1 << (n_hashes // _HASHES_PER_BLOCK).bit_length()
