import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from resettle.llm.lm_scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower_bytes,
    generate_text,
    records,
)


class SequentialContextTree:
    """Reference context-tree weighting (CTW) model that updates per bit and predicts from a ratio of root weights."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def decisions(self, text):
        data = b"\xff" * self.depth + ascii_lower_bytes(text) + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n in range(8):
                yield [
                    (bits[:n], data[pos - order : pos])
                    for order in range(self.depth, -1, -1)
                ], int(bits[n])

    def updated(self, path, bit):
        updates, log_ratio = {}, None
        for node in path:
            counts, log_kt, log_children, log_weight = self.nodes[node]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children += log_ratio or 0
            new_log_weight = (
                log_kt
                if log_ratio is None
                else max(log_kt, log_children)
                + math.log((1 + math.exp(-abs(log_kt - log_children))) / 2)
            )
            updates[node], log_ratio = (
                (counts[0] + 1 - bit, counts[1] + bit),
                log_kt,
                log_children,
                new_log_weight,
            ), new_log_weight - log_weight
        return updates, log_ratio

    def learn(self, text):
        for path, bit in self.decisions(text):
            self.nodes.update(self.updated(path, bit)[0])

    def score(self, text):
        return sum(
            self.updated(path, bit)[1] for path, bit in self.decisions(text)
        ) / math.log(10)


@pytest.mark.parametrize(("depth", "block_bytes"), [(3, 500), (5, 1 << 20)])
def test_scores_match_sequential_reference_models(spark, depth, block_bytes):
    texts = [
        *(generate_text(seed, 8, vocabulary=12) for seed in range(14)),
        *EDGE_CASE_TEXTS,
        "abcabd" * 40,
    ]
    rows = [*enumerate(texts), *[(1, texts[1])] * 9, (None, "w3 unheard of")]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    tree = SequentialContextTree(depth)
    counts = Counter(
        token
        for text in train_texts
        for token in [*ascii_lower_bytes(text).split(), None]
    )
    for text in train_texts:
        tree.learn(text)

    actual = records(
        score_documents(
            documents(spark, rows), F.col("doc_id") % 3 != 0, depth, block_bytes
        )
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row["doc_id"]]
        frequencies = [
            counts[token] for token in [*ascii_lower_bytes(text).split(), None]
        ]
        assert row["held_out"] == (not (row["doc_id"] or 0) % 3)
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["train_tokens"] == counts.total()
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(tree.score(text))


def test_gibberish_has_higher_bits_per_byte_than_long_held_out_text(spark):
    rows = [
        (0, generate_text(0, 40_000)),
        (1, generate_text(1, 40_000)),
        (2, "qz#~ jxv!!k $$p"),
    ]
    scores_by_id = {
        row["doc_id"]: row
        for row in records(
            score_documents(documents(spark, rows), F.col("doc_id") == 0, 2)
        )
    }
    assert scores_by_id[1]["n_tokens"] == 40_001
    assert (
        scores_by_id[1]["bits_per_byte"] < 2.5 and scores_by_id[2]["bits_per_byte"] > 7
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = records(score_documents(documents(spark, [(1, None)]), F.lit(False)))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (1, 0, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)


def test_empty_input(spark):
    assert records(score_documents(documents(spark, []), F.lit(True))) == []
