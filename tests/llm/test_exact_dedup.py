import hashlib
from collections import Counter

import pytest

from resettle.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from resettle.llm.hash_index import Directory, HashIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    ascii_lower_bytes,
    generate_text,
    records,
)


def brute_force(rows, previous_rows=()):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in [*previous_rows, *rows]
            if ascii_lower_bytes(other_text) == ascii_lower_bytes(text)
        ]
        keep_id = max(set(ids) - {None}, default=None)
        seen_before = any(
            ascii_lower_bytes(other_text) == ascii_lower_bytes(text)
            for _, other_text in previous_rows
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
            ascii_lower_bytes(text)
        ).hexdigest(), seen_before


def collect_duplicate_groups(spark, rows, index):
    return Counter(
        map(
            tuple,
            group_exact_duplicates(documents(spark, rows), index)
            .drop("text_hash")
            .collect(),
        )
    )


def test_splits_only_buckets_over_capacity():
    directory = Directory()
    assert directory.make_room([1], [6, 6, 1, 1, 0, 0, 2, 3], capacity=10) == {
        8: 6,
        9: 6,
        5: 2,
        3: 5,
    }
    assert directory.slots == [8, 9, 5, 5, 3, 3, 3, 3]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Same text",
        "SAME TEXT",
        "same text ",
        "É",
        "é",
        *["hot"] * 90,
        *["x" * 200_000] * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, "same text"),
        (None, "nameless"),
        *[(500, "twice")] * 2,
    ]
    assert collect_duplicate_groups(
        spark, rows, HashIndex(spark, bucket_bytes=100, hash_bits=2)
    ) == Counter(brute_force(rows))


def test_index_grows_incrementally_and_rewrites_only_affected_buckets(spark, tmp_path):
    first_batch = [(n, generate_text(n, 5)) for n in range(20)]
    second_batch = [(100 + n, generate_text(n, 5)) for n in range(10, 90)]
    third_batch = [(-1, generate_text(15, 5))]
    directories, previous_rows = [], []
    for rows in (first_batch, second_batch, third_batch):
        index = HashIndex(spark, tmp_path, bucket_bytes=600)
        assert collect_duplicate_groups(spark, rows, index) == Counter(
            brute_force(rows, previous_rows)
        )
        directories.append(index.directory)
        previous_rows += rows
    assert directories[0].depth < directories[1].depth == directories[2].depth
    assert all(load <= 600 for _, load in directories[2].stored.values())
    assert len(directories[2].stored.items() - directories[1].stored.items()) == 1
    assert index.entries().count() == 90
    with pytest.raises(ValueError, match="63 bits"):
        HashIndex(spark, tmp_path, hash_bits=8)


def test_keeps_one_row_per_distinct_text(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (2, "a"),
            (3, None),
            (4, ""),
            (None, "b"),
            (None, "a"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    actual = records(deduped_df)
    assert deduped_df.columns == docs.columns and Counter(
        row["doc_id"] for row in actual
    ) == Counter([2, 4, None])
    assert_passed_through(actual)


def test_deduplicates_across_batches_and_reruns_are_idempotent(spark, tmp_path):
    batches = {
        "monday": [(1, "same text")],
        "tuesday": [(2, "Same text"), (3, "new"), (4, "new")],
    }
    for batch_id, expected in [("monday", [1]), ("tuesday", [4])] * 2:
        deduped_df = drop_exact_duplicates(
            documents(spark, batches[batch_id]), HashIndex(spark, tmp_path), batch_id
        )
        assert [row["doc_id"] for row in records(deduped_df)] == expected
    assert [
        row["group_size"] for row in records(HashIndex(spark, tmp_path).entries())
    ] == [2, 2]


def test_empty_input(spark):
    assert records(drop_exact_duplicates(documents(spark, []))) == []
