"""Context-tree weighting over bytes, trained from counts.

A byte is modeled as eight binary decisions. Each decision, given the byte's earlier bits, has a tree of
contexts: empty, the last byte, the last two, and so on. A node holds a Krichevsky-Trofimov (KT) estimate and
mixes it with the product of its children, with equal weights (Willems, Shtarkov and Tjalkens, 1995). Both
depend only on counts, not on the order of observations, so a corpus can be counted in parallel.

A *gram* packs a byte and its context into an integer: the most recent context byte first, the byte itself last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import ragged_range
from resettle.llm.corpus import materialize_and_count
from resettle.llm.text import case_folded_bytes

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
_BOUNDARY = b"\xff"
_GRAMS_PER_TASK = 100_000


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the grams for every byte and end-of-text marker, with A-Z lowercased, and the gram count per text."""
    data, offsets = case_folded_bytes(texts, _BOUNDARY * depth)
    padded = np.concatenate((np.frombuffer(_BOUNDARY * depth, np.uint8), data))
    grams = np.zeros(len(data), np.uint32 if depth < 4 else np.int64)
    for lag in (*range(1, depth + 1), 0):
        grams <<= 8
        grams |= padded[depth - lag : len(padded) - lag]
    is_valid = np.ones(len(data), bool)
    is_valid[ragged_range(offsets[1:] - depth + 1, np.full(len(texts), depth - 1))] = (
        False
    )
    return grams[is_valid], np.diff(offsets) - depth + 1


def predict(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(gram, log10_p)``, the log probability of each gram's byte given its context.

    ``counts`` holds the ``(gram, n)`` training counts. Grams to be predicted that were not seen in training
    must be included with a count of 0. The subtrees below two bytes of context are independent and bounded
    in size by the alphabet, so they are computed in parallel tasks. The levels above them have at most
    256 * 255 nodes regardless of corpus size, and are aggregated and broadcast.
    """
    materialized, n_grams = materialize_and_count(counts, "gram-counts")
    n_tasks = max(1, math.ceil(n_grams / _GRAMS_PER_TASK))
    subtree_hash = F.xxhash64(F.shiftright("gram", 8 * (depth - 1)))
    subtrees = materialized.withColumn(
        "task", F.pmod(subtree_hash, F.lit(n_tasks))
    ).groupBy("task")

    def aggregate_subtrees(grams: pa.Table) -> pa.Table:
        levels = [level for level, _, _, _ in _traverse_tree(grams, depth)]
        return pa.concat_tables(pa.table(level.for_parents()) for level in levels)

    partial_sums = subtrees.applyInArrow(
        aggregate_subtrees, "nodes long, zeros double, ones double, log_children double"
    )
    totals = (
        partial_sums.groupBy("nodes")
        .agg(*(F.sum(name).alias(name) for name in partial_sums.columns[1:]))
        .toArrow()
    )
    broadcast_totals = counts.sparkSession.sparkContext.broadcast(
        {name: totals[name].to_numpy() for name in partial_sums.columns}
    )

    def score_grams(grams: pa.Table) -> pa.Table:
        first_level, _ = _Level.merging(**broadcast_totals.value)
        root, root_indices = _Level.merging(**first_level.for_parents())
        log10_p = np.zeros(len(grams))
        for level, node_indices, bits, probs in _traverse_tree(grams, depth):
            node_indices = np.searchsorted(
                first_level.nodes, level.for_parents()["nodes"]
            )[node_indices]
            log10_p += np.log10(
                root.mix(
                    root_indices[node_indices],
                    bits,
                    first_level.mix(node_indices, bits, probs),
                )
            )
        return pa.table({"gram": grams["gram"], "log10_p": log10_p})

    return subtrees.applyInArrow(score_grams, "gram long, log10_p double")


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth. A node is encoded as its context plus one byte: a leading 1 and the bits seen so far."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def merging(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> tuple["_Level", np.ndarray]:
        """Sum contributions by node, returning the level and each contribution's node index.

        Omit ``log_children`` for leaves.
        """
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(node_indices, zeros)
        ones = np.bincount(node_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes))), node_indices
        log_total = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
        return (
            cls(
                nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
            ),
            node_indices,
        )

    def for_parents(self) -> dict[str, np.ndarray]:
        """Return each node's contribution to its parent, whose context is one byte shorter."""
        parents = (self.nodes >> 16 << 8) | (self.nodes & 0xFF)
        return {
            "nodes": parents,
            "zeros": self.zeros,
            "ones": self.ones,
            "log_children": self.log_weighted,
        }

    def mix(
        self,
        node_indices: np.ndarray,
        bits: np.ndarray,
        child_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return the probability of each bit at its node, mixing the node's KT estimate with ``child_probs``."""
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        weight = self.own_share[node_indices]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _traverse_tree(
    table: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit position, yield the depth-two level and each gram's node index, bit and probability at that level."""
    grams = table["gram"].to_numpy()
    counts = table["n"].to_numpy()
    for remaining_bits in range(8, 0, -1):
        bits = (grams >> (remaining_bits - 1)) & 1
        leaves = (grams >> 8 << 8) | ((grams & 0xFF | 0x100) >> remaining_bits)
        level, node_indices = _Level.merging(leaves, counts * (1 - bits), counts * bits)
        probs = level.mix(node_indices, bits, 0.0)
        for _ in range(depth - 2):
            level, parent_indices = _Level.merging(**level.for_parents())
            node_indices = parent_indices[node_indices]
            probs = level.mix(node_indices, bits, probs)
        yield level, node_indices, bits, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])[
        encoded.indices.to_numpy()
    ]
