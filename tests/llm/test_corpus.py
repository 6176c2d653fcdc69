"""Tests for the helpers shared by all text operators."""

from contextlib import ExitStack

import pytest

from resettle.llm.corpus import (
    _FREE_SHUFFLE_FILES,
    freeing_shuffle_files,
    keyed,
    find_removals,
    join_results_deduplicated,
    settle,
    apply_removals,
)
from tests.llm.support import assert_passed_through, documents, records
from tests.support import physical_plan, session_settings, collect_sorted_tuples


def test_deduplicating_join_shuffles_each_side_once(spark, as_if_large):
    docs_df = settle(
        documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None)]), "docs"
    )
    result_df = join_results_deduplicated(
        docs_df, settle(keyed(docs_df.filter("NOT text <=> 'b'")).distinct(), "kept")
    )
    assert physical_plan(result_df, "simple").count("Exchange") == 2
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (2, None),
    ]


@pytest.mark.parametrize("threshold", ["10m", "1k", "-1"])
def test_apply_removals_deduplicates_retained_documents(spark, threshold):
    rows = [
        (n % 300 or None, None if n % 7 == 0 else f"text {n % 2}") for n in range(340)
    ]
    docs_df = settle(documents(spark, rows), "docs")
    removals_df = settle(
        find_removals(
            keyed(
                docs_df,
                (docs_df.doc_id.isNull() | (docs_df.doc_id % 2 == 0)).alias("kept"),
            )
        ),
        "lost",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = apply_removals(docs_df, removals_df)
        actual = records(result_df)
    expected = {row for row in rows if (row[0] or 0) % 2 == 0}
    assert result_df.columns == docs_df.columns and len(actual) == len(expected)
    assert {(row["doc_id"], row["text"]) for row in actual} == expected
    assert_passed_through(actual)


def test_removing_few_documents_does_not_shuffle_text(spark):
    docs_df = settle(documents(spark, [(n, f"text {n}") for n in range(50)]), "docs")
    result_df = apply_removals(
        docs_df,
        settle(
            find_removals(keyed(docs_df, (docs_df.doc_id > 4).alias("kept"))), "lost"
        ),
    )
    assert (
        "Exchange hashpartitioning" not in physical_plan(result_df, "simple")
        and result_df.count() == 45
    )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(_FREE_SHUFFLE_FILES)
    first_context = ExitStack()
    first_context.enter_context(freeing_shuffle_files(spark))
    with freeing_shuffle_files(spark):
        first_context.close()
        assert spark.conf.get(_FREE_SHUFFLE_FILES) == "true"
    assert spark.conf.get(_FREE_SHUFFLE_FILES) == original_value
