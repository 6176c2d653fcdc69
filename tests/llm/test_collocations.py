"""Test frequent phrase counts and scores against a brute-force reference. All text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resettle.llm.collocations import find_collocations, score_phrases, top_collocations
from resettle.llm.misra_gries import Summary, required_capacity
from resettle.llm.phrase_counts import count_frequent_phrases
from resettle.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, ascii_lower_bytes
from tests.support import nulls_first, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower_bytes(text).decode()):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                counts.update(
                    (lang, *words[start:end])
                    for end in range(start, min(start + max_words, len(words)) + 1)
                )
    return counts


def brute_force(rows, min_count, covered_percent, top):
    counts, scored_by_lang = count_ngrams(rows), {}
    candidates = {
        (lang, " ".join(words)): n
        for (lang, *words), n in counts.items()
        if words[1:] and n >= min_count
    }
    for (lang, phrase), n in candidates.items():
        containing_counts = (
            m
            for (other_lang, other), m in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        )
        if sum(100 * m >= covered_percent * n for m in containing_counts) > 1:
            continue
        words, total = phrase.split(" "), counts[lang,]
        split_counts = [
            (counts[lang, *words[:i]], counts[lang, *words[i:]])
            for i in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * n * total // (pair[0] * pair[1])
        )
        scored_by_lang.setdefault(lang, []).append(
            (lang, phrase, n, left, right, total, 1000 * n * total // (left * right))
        )
    ranked = (
        sorted(group, key=lambda row: (-row[6], -row[2], row[1].encode()))[:top]
        for group in scored_by_lang.values()
    )
    return sorted(
        ((*row, rank) for group in ranked for rank, row in enumerate(group, 1)),
        key=nulls_first,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "no\xa0break",
        "New York",
        "as soon as it can be",
        "日本",
        "😀",
        "￿",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", "\x0b", "?!", ";", ":"]

    def make_text(n_words):
        return "".join(
            rng.choice([*words, f"rare{rng.randrange(3000)}"]) + rng.choice(separators)
            for _ in range(n_words)
        )

    rows = [
        (n, make_text(rng.randrange(60)), rng.choice(["en", "en", "de", None]))
        for n in range(150)
    ]
    edge_cases = [(None, text, "en") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *edge_cases,
        *[(7, "same row again", "de")] * 9,
        (500, make_text(4000), "fr"),
        (501, "la " * 30, "tiny"),
    ]


@given(
    st.lists(st.lists(st.integers(0, 40) | st.integers(0, 3), max_size=60), max_size=8),
    st.integers(1, 30),
)
def test_merged_summaries_retain_all_frequent_keys(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = required_capacity(exact_counts.total(), threshold)
    summaries = [
        Summary(),
        *(
            Summary(np.array(keys, np.int64), np.ones(len(keys), np.int64))
            for keys in streams
        ),
    ]
    while len(summaries) > 1:
        summaries.append(summaries.pop(0).merge(summaries.pop(0), capacity))
    [summary] = summaries
    estimates = Counter(dict(zip(summary.keys.tolist(), summary.counts.tolist())))
    assert len(estimates) <= capacity
    assert all(
        estimates[key] <= n <= estimates[key] + summary.error
        for key, n in exact_counts.items()
    )
    assert {key for key, n in exact_counts.items() if n >= threshold} <= set(
        summary.may_reach(threshold).tolist()
    )


def test_undersized_summary_raises():
    with pytest.raises(ValueError, match="may have lost"):
        Summary().merge(Summary(np.arange(3), np.full(3, 5)), 2).may_reach(5)


@pytest.mark.parametrize(
    ("min_count", "block_bytes"), [(1, 1 << 20), (8, 1500), (300, 9000)]
)
def test_counts_are_exact_regardless_of_block_size(
    spark, corpus, min_count, block_bytes
):
    result_df = count_frequent_phrases(
        documents(spark, corpus, SCHEMA), F.col("lang"), min_count, 5, block_bytes
    )
    ngrams = (
        (lang, " ".join(words), len(words), n)
        for (lang, *words), n in count_ngrams(corpus).items()
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (row for row in ngrams if row[3] >= min_count), key=nulls_first
    )


def test_finds_phrase_that_occurs_at_most_once_per_block(spark):
    rows = [
        (n, f"own{n} thinly spread. " + "almost there " * (n > 0), "en")
        for n in range(40)
    ]
    result_df = count_frequent_phrases(
        documents(spark, rows, SCHEMA), F.col("lang"), 40, 2, block_bytes=1
    )
    counts = dict(
        collect_sorted_tuples(result_df.filter("n_words > 0"), "phrase", "count")
    )
    assert counts == {"spread": 40, "thinly": 40, "thinly spread": 40}


@pytest.mark.parametrize(("covered_percent", "top"), [(100, 10_000), (60, 12)])
def test_scores_and_ranks_match_brute_force(
    spark, as_if_large, corpus, covered_percent, top
):
    result_df = find_collocations(
        documents(spark, corpus, SCHEMA), F.col("lang"), 8, 5, covered_percent
    )
    assert collect_sorted_tuples(top_collocations(result_df, top)) == brute_force(
        corpus, 8, covered_percent, top
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**14 + 31
    joint = 10**12 + 39
    left = 3 * 10**12 + 1
    right = 7 * 10**12 + 3
    rows = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, joint),
    ]
    scored_df = score_phrases(
        create_local_df(
            spark, rows, "group string, phrase string, n_words int, count long"
        )
    )
    assert collect_sorted_tuples(scored_df, "score") == [
        (1000 * joint * total // (left * right),)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " . ", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        top_collocations(
            find_collocations(documents(spark, rows, SCHEMA), F.col("lang"), 1), 5
        ).collect()
        == []
    )
