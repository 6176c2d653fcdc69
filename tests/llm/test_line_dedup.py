import random
from collections import Counter

import numpy as np
import pytest

from resettle.llm.bloom import DuplicateBloomFilter, locate_bits
from resettle.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    ascii_lower_bytes,
    generate_text,
    records,
)


def brute_force(rows):
    min_doc_ids = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            key = ascii_lower_bytes(line).strip().decode()
            min_doc_ids[key] = min(doc_id, min_doc_ids.get(key, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [ascii_lower_bytes(line).strip().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if doc_id is None or len(key) < 10 or min_doc_ids[key] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_keeps_duplicate_lines_only_in_lowest_id_document(spark, broadcast_bytes):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 3) for seed in range(400)] + [
        "ninechars",
        "ten  chars",
        "ééééééééé",
        "éééééééééé",
        "",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(100, 250)
    ] + list(enumerate(EDGE_CASE_TEXTS, 20))
    rows += [
        (1, "All rights reserved\nown line one\nAll rights reserved"),
        (2, " \tALL RIGHTS RESERVED\r\nown line two\nall rights reserved\n"),
        (2, "another text under a used id\nown line two"),
        (3, "All rights reserved"),
        *[(4, "a row that is repeated\nown line one")] * 2,
        (None, "All rights reserved\nonly the nameless"),
        (5, "only the nameless\n All rights reserved\nÉÉÉÉÉÉÉÉÉÉ"),
        (6, "\n".join(f"line number {n}\nAll rights reserved" for n in range(5000))),
    ]
    actual = records(
        drop_duplicate_lines(documents(spark, rows), broadcast_bytes=broadcast_bytes)
    )
    results = Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in actual
    )
    assert results == Counter(brute_force(rows))
    assert {
        (2, "own line two\n", 4, 2),
        (3, "", 1, 1),
        (20, None, 1, 0),
    } <= results.keys()
    assert_passed_through(actual)


def test_overwrites_input_columns_colliding_with_output_columns(spark):
    docs = documents(
        spark,
        [(1, "one\ntwo", "x", "y")],
        "doc_id long, text string, n_lines string, N_Dropped string",
    )
    (row,) = records(drop_duplicate_lines(docs))
    assert (row["n_lines"], row["n_dropped"]) == (2, 0)


def test_empty_input(spark):
    assert records(drop_duplicate_lines(documents(spark, []))) == []


def test_duplicate_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 1 << 62, 100_000)
    bloom_filter = DuplicateBloomFilter(len(hashes))
    for batch in (hashes[:50_000], hashes[49_000:], np.repeat(hashes[:1], 2)):
        bloom_filter.add(batch)
    duplicate_bits = bloom_filter.twice_seen()
    blocks, masks = locate_bits(hashes, len(duplicate_bits))
    is_candidate = duplicate_bits[blocks] & masks == masks
    assert is_candidate[0] and is_candidate[49_000:50_000].all()
    assert is_candidate.mean() < 0.02 and duplicate_bits.nbytes < 10_000
