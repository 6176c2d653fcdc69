"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Blocking avoids loading the whole vocabulary into one task. Two words one edit apart match before and after the
edit, so each block holds the words that match outside a window of positions and handles the pairs whose first
mismatch is inside it. Each word starts with two windows, one per half, and oversized blocks are halved again.
Tasks then scan sorted blocks (see ``edit_scan``) and return per-word aggregates instead of the pairs.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.corpus import (
    group_round_robin,
    settle,
    materialize_and_count,
    workspace,
)
from resettle.llm.edit_scan import find_single_edit_pairs
from resettle.llm.text import fold_case
from resettle.operators.joins import lookup_join
from resettle.runtime import task_count

# Matches a run of ASCII and Latin-1 letters. Assumes A-Z has already been lowercased.
LATIN_WORD_PATTERN = "[a-zÀ-ÿ]+"

# Blocking key: the length of a pair's shorter word, the window ``[first, last)``, and a hash of the text outside it.
_BLOCK_KEY = ["shorter", "first", "last", "outside"]

# Blocks per word before oversized blocks are split: two as a pair's shorter word and two as the longer.
_BLOCKS_PER_WORD = 4


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for each match in the full text after lowercasing A-Z. Null texts yield no rows."""
    words = F.regexp_extract_all(fold_case(F.col("text")), F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    task_words: int = 50_000,
) -> DataFrame:
    """Return one row per distinct ``word`` with its count ``n`` and its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is
    a word's neighbour count. ``form`` is its most frequent neighbour, with ties broken by code-point order,
    provided that neighbour's count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of ``form`` links, or the word itself if it has no form.

    Null and empty words are ignored, there is no maximum word length, and duplicate rows are all counted.
    Other columns are ignored, and empty input produces empty output.

    Args:
        occurrences: One row per occurrence of a ``word``, such as the output of ``word_occurrences``.
        min_length: Words with fewer code points are excluded.
        min_count: Words with fewer occurrences are excluded.
        ratio: Minimum ratio of a form's count to the word's count. Must exceed 1 to prevent cycles.
        task_words: Approximate number of words a task scans at once. Does not affect the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    spark = occurrences.sparkSession
    with workspace(spark, "spellings") as persist_result:
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # Combine both checks in one predicate so the length filter is not pushed down to every occurrence.
        is_eligible = F.when(F.col("n") >= min_count, F.length("word")) >= max(
            min_length, 1
        )
        vocabulary, n_words = materialize_and_count(
            counts.filter(is_eligible), "vocabulary"
        )

        n_buckets = max(
            math.ceil(_BLOCKS_PER_WORD * n_words / task_words), task_count(spark)
        )
        entries = _assign_word_blocks(vocabulary, max(min_length, 1), task_words)
        buckets = group_round_robin(
            entries.withColumn(
                "list", F.pmod(F.xxhash64(*_BLOCK_KEY), F.lit(n_buckets))
            ),
            "list",
            n_buckets,
        )
        partial_counts = buckets.applyInArrow(
            _count_near_words, "word string, n_near long, form string, form_n long"
        )
        best_neighbour = F.min(
            F.struct((-F.col("form_n")).alias("rarity"), "form")
        ).alias("best")
        neighbour_stats = partial_counts.groupBy("word").agg(
            F.sum("n_near").alias("n_near"), best_neighbour
        )

        meets_ratio = -F.col("best.rarity") >= ratio * F.col("n")
        forms = vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(meets_ratio, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_ratio, -F.col("best.rarity")).alias("form_n"),
        )
        forms = settle(forms, "forms")
        with_roots = forms.join(_resolve_roots(forms), "word", "left")
        return persist_result(
            with_roots.select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def _assign_word_blocks(
    vocabulary: DataFrame, min_length: int, max_words: int
) -> DataFrame:
    """Return one row per word and block. Blocks with a single-position window are bounded by the alphabet size."""
    exploded = vocabulary.withColumn(
        "shorter", F.explode(F.expr("array(length(word), length(word) - 1)"))
    )
    to_split = exploded.filter(F.col("shorter") >= min_length).selectExpr(
        "*", "0 AS first", "shorter + 1 AS last"
    )
    assigned = []
    while True:
        entries = _halve_windows(to_split)
        sizes = entries.filter("last - first > 1").groupBy(*_BLOCK_KEY).count()
        oversized, n_oversized = materialize_and_count(
            sizes.filter(F.col("count") > max_words).drop("count"), "crowded-blocks"
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, assigned, entries)
        assigned.append(lookup_join(entries, oversized, _BLOCK_KEY, "left_anti"))
        to_split = settle(
            lookup_join(entries, oversized, _BLOCK_KEY, "left_semi"), "crowded-words"
        )


def _halve_windows(entries: DataFrame) -> DataFrame:
    middle = "int((first + last) DIV 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "shorter",
        f"stack(2, first, {middle}, {middle}, last) AS (first, last)",
    )
    return halves.selectExpr(
        "*", "xxhash64(left(word, first), right(word, shorter - last)) AS outside"
    )


def _count_near_words(entries: pa.Table) -> pa.Table:
    """Return each entry's neighbour count and most frequent neighbour, using only the pairs its block handles."""
    entries = entries.sort_by([(name, "ascending") for name in (*_BLOCK_KEY, "word")])
    words = entries["word"].combine_chunks()
    blocks = np.stack([entries[name].to_numpy() for name in _BLOCK_KEY])
    left, right, prefix_len = find_single_edit_pairs(
        words, np.append(True, (blocks[:, 1:] != blocks[:, :-1]).any(axis=0))
    )

    (shorter, first, last, _), lengths = (
        blocks[:, left],
        pc.utf8_length(words).to_numpy(),
    )
    in_block = (
        (np.minimum(lengths[left], lengths[right]) == shorter)
        & (first <= prefix_len)
        & (prefix_len < last)
    )
    sources = np.append(left[in_block], right[in_block])
    neighbours = np.append(right[in_block], left[in_block])

    by_frequency = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    n_near = np.bincount(sources, minlength=len(words))
    best_rank = np.full(len(words), len(words))
    np.minimum.at(best_rank, sources, np.argsort(by_frequency)[neighbours])
    matched = np.flatnonzero(n_near)
    forms = entries.take(by_frequency[best_rank[matched]])
    return pa.table(
        {
            "word": words.take(matched),
            "n_near": n_near[matched],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words that have a form. Pointer jumping doubles the resolved depth on each pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        updated = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS further"), "root"
        )
        updated = updated.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        updated, n_changed = materialize_and_count(updated, "roots", "moved")
        roots = updated.drop("moved")
        if not n_changed:
            return roots
