from collections import Counter
from itertools import accumulate

import pytest

from resettle.llm.mixing import apply_curriculum, plan_curriculum
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    ascii_lower_bytes,
    records,
)

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"


def test_sources_meet_their_capped_targets(spark):
    # In code point order, the source weights are 3, 1, 2, 3 and 1. Allocating 3,000 words caps "Z" and null, then "é", then "z".
    sizes = {"Z": 100, "a": 800, "z": 500, "é": 500, None: 100}
    rows = [
        ("word " * 10, source)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    docs = documents(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA_WITH_SOURCE
    )
    plan = plan_curriculum(docs)
    targets = {row["source"]: row["target"] for row in records(plan.documents)}
    assert targets == pytest.approx(
        {"Z": 200, "a": 600, "z": 1000, "é": 1000, None: 200}
    )

    stream = records(apply_curriculum(docs, plan))
    assert {
        source: 10 * n for source, n in Counter(row["source"] for row in stream).items()
    } == pytest.approx(targets)
    assert max(Counter(row["doc_id"] for row in stream).values()) == 2
    assert [row["position"] for row in stream] == list(range(0, 3000, 10))
    assert_passed_through(stream)
    repartitioned_draws = (
        plan_curriculum(docs.repartition(3))
        .draws.select("position", "doc_id")
        .collect()
    )
    assert sorted(map(tuple, repartitioned_draws)) == [
        (row["position"], row["doc_id"]) for row in stream
    ]


def test_source_mix_follows_schedules_throughout_training(spark):
    docs = documents(
        spark,
        [(n, "word", ["early", "late", "never"][n % 3]) for n in range(2400)],
        SCHEMA_WITH_SOURCE,
    )
    plan = plan_curriculum(
        docs, [(0, 0, 0)], {"early": (2, 2, 0), "late": (0, 0, 2)}, budget=1 / 3
    )
    draws = records(plan.draws)
    quarter_counts = Counter(
        (row["position"] // 200, row["doc_id"] % 3) for row in draws
    )
    assert quarter_counts == {
        (0, 0): 200,
        (1, 0): 200,
        (2, 0): 150,
        (2, 1): 50,
        (3, 0): 50,
        (3, 1): 150,
    }
    assert all(abs(row["progress"] - row["position"] / 800) < 0.01 for row in draws)


def test_last_document_is_selected_to_fit_target(spark):
    docs = documents(
        spark,
        [(n, "word " * (1 + n // 3 % 50), f"s{n % 3}") for n in range(3000)],
        SCHEMA_WITH_SOURCE,
    )
    sampled_sizes = Counter()
    for row in records(plan_curriculum(docs, budget=0.2).draws):
        sampled_sizes[row["doc_id"] % 3] += row["size"]
    assert sampled_sizes == {0: 7650, 1: 2550, 2: 5100}


def test_progress_ties_are_broken_by_doc_id(spark):
    docs = documents(
        spark, [(9 - n, "word", f"source {n}") for n in range(6)], SCHEMA_WITH_SOURCE
    )
    draws = sorted(
        records(plan_curriculum(docs, [(1, 1)], budget=1).draws),
        key=lambda row: row["position"],
    )
    assert len({row["progress"] for row in draws}) == 1 and [
        row["doc_id"] for row in draws
    ] == list(range(4, 10))


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000]
    rows = [
        *((n, text, "s") for n, text in enumerate(texts)),
        (4, "one", "t"),
        (None, "has no id", "s"),
    ]
    docs = documents(spark, rows, SCHEMA_WITH_SOURCE).withColumnRenamed(
        "key", "Position"
    )
    plan = plan_curriculum(docs, budget=5)
    sizes = {doc_id: len(ascii_lower_bytes(text).split()) for doc_id, text, _ in rows}
    assert Counter(
        map(tuple, plan.documents.select("doc_id", "size").collect())
    ) == Counter(sizes.items())
    stream = records(apply_curriculum(docs, plan))
    assert Counter(row["doc_id"] for row in stream) == {
        doc_id: 2 for doc_id, size in sizes.items() if size
    }
    assert [row["position"] for row in stream] == [
        0,
        *accumulate(sizes[row["doc_id"]] for row in stream[:-1]),
    ]


def test_empty_input(spark):
    docs = documents(spark, [], SCHEMA_WITH_SOURCE)
    assert records(apply_curriculum(docs, plan_curriculum(docs))) == []


def test_rejects_schedules_of_different_lengths(spark):
    with pytest.raises(ValueError, match="same number"):
        plan_curriculum(documents(spark, [], SCHEMA_WITH_SOURCE), [(1, 2), (1, 2, 3)])
