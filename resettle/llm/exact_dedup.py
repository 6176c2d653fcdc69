"""Exact document deduplication, using an extendible hash index that can persist across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.corpus import (
    DOCUMENT_KEY,
    keyed,
    find_removals,
    settle,
    apply_removals,
    workspace,
)
from resettle.llm.hash_index import HashIndex
from resettle.llm.text import fold_case, null_to_empty
from resettle.operators.joins import lookup_join


def group_exact_duplicates(
    docs: DataFrame, index: HashIndex | None = None, batch: str | None = None
) -> DataFrame:
    """Return each row's document key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``seen_before``.

    Texts are compared byte for byte after lowercasing A-Z, and the digest is computed on that normalized
    form. Each duplicate group keeps the row with the largest id. If ``index`` is given, the rows are inserted
    into it. Groups then include rows from earlier runs, and ``seen_before`` flags texts those runs added.
    Pass a ``batch`` name to make a run idempotent: rerunning it changes neither the index nor the result.

    A null text is treated as empty, and long texts are never truncated. Every row counts toward its group's
    size. A row with a null id is kept only if all ids in its group are null, and rows tied for the largest
    id are all marked as kept. Other columns are ignored, and empty input produces empty output.
    """
    index = index or HashIndex(docs.sparkSession)
    duplicate_groups = index.insert(
        keyed(docs, fold_case(null_to_empty("text")).alias("content")), batch
    )
    return duplicate_groups.selectExpr(
        *DOCUMENT_KEY,
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
        "seen_before"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: HashIndex | None = None, batch: str | None = None
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``group_exact_duplicates``, one per tie, with all columns unchanged.

    A text that an earlier run added to ``index`` was already emitted by that run, so all its rows are dropped.
    """
    with workspace(docs.sparkSession, "lost-documents") as materialize_result:
        duplicate_groups = group_exact_duplicates(docs, index, batch)
        keep_flags = settle(
            duplicate_groups.selectExpr(
                *DOCUMENT_KEY, "text_sha256", "kept AND NOT seen_before AS kept"
            ),
            "verdicts",
        )
        kept_by_digest = keep_flags.filter("kept").groupBy("text_sha256")
        ties = kept_by_digest.agg(
            F.min("text_hash").alias("first"), F.count("*").alias("n_rows")
        ).filter("n_rows > 1")
        with_tiebreaker = lookup_join(keep_flags, settle(ties, "ties"), "text_sha256")
        removals = materialize_result(
            find_removals(
                with_tiebreaker.withColumn(
                    "kept", F.expr("kept AND (first IS NULL OR first = text_hash)")
                )
            )
        )
    return apply_removals(docs, removals)
