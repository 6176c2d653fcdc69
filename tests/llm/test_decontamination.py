import random
import re
from collections import Counter

import pytest

from resettle.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    ascii_lower_bytes,
    generate_text,
    records,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower_bytes(text))
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9)) if words else []:
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, item_ids - {None}))
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_finds_all_benchmark_ngram_matches(spark, block_bytes):
    rng = random.Random(4)
    numbered_text = " ".join(f"n{n}" for n in range(30))
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(8, 14)))) for n in range(100, 125)
    ]
    items += [
        (2, numbered_text),
        (10, numbered_text),
        (10, "Solo"),
        (None, "two words"),
    ]
    items += [(3, None), (4, "?!"), *[(5, "x y z")] * 2]
    texts = [
        *(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "N3, n4; n5_n6\nn7 (n8) n9 n10 n11 n12 end",
        *("n0 n1 n2 n3 n4 n5 n6 n7 n8", "n9 n10 n11"),
        *("solo", "Two-words x y", "z soloé"),
        f"{generate_text(1, 30_000)} {numbered_text}",
    ]
    rows = [*enumerate(texts), (None, "x y z"), *[(0, "a solo")] * 2]
    actual = records(
        find_contamination(
            documents(spark, rows),
            documents(spark, items, ITEM_SCHEMA),
            block_bytes=block_bytes,
        )
    )
    results = Counter(
        (row["doc_id"], row["n_words"], tuple(row["hit_words"]), tuple(row["item_ids"]))
        for row in actual
    )
    assert results == Counter(brute_force(rows, items))
    assert (68, 11, tuple(range(10)), ("10", "2")) in results
    assert_passed_through(actual)


def test_lower_containment_threshold_matches_edited_text(spark):
    rows = [
        (1, "a b c d X f g h i j"),
        (2, "a b X d e f X h i j"),
        (3, "X b c d e f g h i X"),
        (4, "b c d e f g h i"),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(
        docs,
        documents(spark, [(1, "a b c d e f g h i j")], ITEM_SCHEMA),
        containment=0.6,
    )
    assert clean_df.columns == docs.columns and [
        row["doc_id"] for row in records(clean_df)
    ] == [2, 4]


def test_handles_input_columns_colliding_with_output_columns(spark):
    docs = documents(
        spark,
        [(1, "one two", "x", "y")],
        "doc_id long, text string, n_words string, hit_words string",
    )
    (row,) = records(
        find_contamination(
            docs, documents(spark, [(7, "two")], "item_id long, text string")
        )
    )
    assert (row["n_words"], row["hit_words"]) == (2, [1])


def test_empty_tables(spark):
    assert (
        records(
            find_contamination(
                documents(spark, []), documents(spark, [(1, "a b")], ITEM_SCHEMA)
            )
        )
        == []
    )
    (row,) = records(
        find_contamination(
            documents(spark, [(1, "a b")]), documents(spark, [], ITEM_SCHEMA)
        )
    )
    assert (row["n_words"], row["hit_words"], row["item_ids"]) == (2, [], [])
