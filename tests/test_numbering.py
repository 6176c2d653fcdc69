import random
from collections import Counter
from itertools import accumulate

import pytest

from resettle.operators.nesting import nest_children, nest_in_pages, unnest_children
from resettle.operators.numbering import (
    number_rows,
    number_rows_by_group,
    add_exclusive_prefix_sum,
)
from resettle.operators.rules import apply_reject_rules, skip_after_first_failure
from tests.support import largest_partition_fraction, nulls_first, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    """Return sorted rows, skewed so that about half share the same parent key."""
    rng = random.Random(0)
    parents = (rng.choice([7, 7, None, rng.randrange(-50, 50)]) for _ in range(6000))
    generated_rows = [
        (parent, rng.randrange(-(2**63), 2**63), rng.randrange(9)) for parent in parents
    ]
    return sorted(generated_rows, key=nulls_first)


def create_shuffled_df(spark, rows, partitions=4):
    shuffled = random.Random(partitions).sample(rows, len(rows))
    return spark.createDataFrame(
        shuffled, "parent bigint, id bigint, size bigint"
    ).repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, rows, partitions
):
    numbered_df = number_rows(
        create_shuffled_df(spark, rows, partitions), ["parent", "id"], start=5
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, position) for position, row in enumerate(rows, 5)
    ]
    assert largest_partition_fraction(numbered_df) < 0.25


def test_tied_rows_are_distributed_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(0, 8000, 1, 16).selectExpr("id div 8000 AS same"), ["same"]
    )
    assert collect_sorted_tuples(numbered_df, "position") == [
        (position,) for position in range(1, 8001)
    ]
    assert largest_partition_fraction(numbered_df) <= 0.25


def test_numbering_restarts_for_each_group_including_null(spark, rows):
    group_counts, expected = Counter(), []
    for row in rows:
        expected.append((*row, 3 + group_counts[row[0]]))
        group_counts[row[0]] += 1
    assert (
        collect_sorted_tuples(
            number_rows_by_group(
                create_shuffled_df(spark, rows), ["parent"], ["id"], start=3
            )
        )
        == expected
    )


def test_prefix_sum_includes_all_preceding_rows(spark, rows):
    totals = accumulate((size for _, _, size in rows), initial=0)
    prefix_sum_df = add_exclusive_prefix_sum(
        create_shuffled_df(spark, rows), ["parent", "id"], "size", "before"
    )
    assert collect_sorted_tuples(prefix_sum_df) == [
        (*row, total) for row, total in zip(rows, totals)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        number_rows_by_group(create_shuffled_df(spark, []), ["parent"], ["id"]).count()
        == 0
    )
    assert (
        add_exclusive_prefix_sum(
            create_shuffled_df(spark, []), ["id"], "size", "before"
        ).count()
        == 0
    )


def test_nest_and_unnest_round_trip(spark, rows):
    nested_df = nest_children(
        create_shuffled_df(spark, rows + rows), "parent", ["id", "size"], "children"
    )
    assert collect_sorted_tuples(
        unnest_children(nested_df, "children").drop("position")
    ) == sorted(rows + rows, key=nulls_first)


def test_pages_are_full_and_in_order(spark, rows):
    pages = collect_sorted_tuples(
        nest_in_pages(
            create_shuffled_df(spark, rows),
            "parent",
            ["size"],
            "children",
            100,
            order_by=["id"],
        )
    )
    flattened = [
        (parent, child.size) for parent, _, children in pages for child in children
    ]
    assert flattened == [(parent, size) for parent, _, size in rows]
    last_pages = {parent: page for parent, page, _ in pages}
    assert last_pages[7] > 20
    assert all(
        len(children) == 100
        for parent, page, children in pages
        if page < last_pages[parent]
    )


@pytest.mark.parametrize(
    ("bad", "reasons"),
    [
        ("position IN (3, 5)", [None, None, "bad", "not_tried", "not_tried"]),
        ("false", [None] * 5),
    ],
)
def test_skips_rows_after_first_failure(spark, bad, reasons):
    validated_df = apply_reject_rules(spark.range(1, 6).toDF("position"), {"bad": bad})
    assert collect_sorted_tuples(
        skip_after_first_failure(validated_df, ["bad"])
    ) == list(enumerate(reasons, 1))
