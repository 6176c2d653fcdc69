"""Test spelling variant grouping against brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resettle.llm.edit_scan import find_single_edit_pairs
from resettle.llm.spelling import (
    _BLOCK_KEY,
    _assign_word_blocks,
    group_spellings,
    word_occurrences,
)
from resettle.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, strings
from tests.support import collect_sorted_tuples

SHORT_WORDS = st.text("ab\x00é😀", min_size=1, max_size=6)


def one_edit_apart(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    return (
        left[prefix_length + (len(left) >= len(right)) :]
        == right[prefix_length + (len(right) >= len(left)) :]
    )


def brute_force(counts, min_length, min_count):
    neighbors = {
        word: []
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    for left, right in combinations(neighbors, 2):
        if (
            left[0] == right[0] or left[-1] == right[-1] or len(left) == 1
        ) and one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    form_counts = {word: counts[form] for word, form in preferred_forms.items()}
    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            form_counts.get(w),
        )
        for w in neighbors
    )


def make_word_occurrences(spark, counts):
    return documents(spark, [(word,) for word in counts.elements()], "word string")


@settings(deadline=None)
@given(st.lists(st.sets(SHORT_WORDS, min_size=1, max_size=40), min_size=1, max_size=3))
def test_single_edit_pairs_match_brute_force_within_each_block(blocks):
    entries = [
        (block_id, word)
        for block_id, block in enumerate(blocks)
        for word in sorted(block)
    ]
    is_block_start = np.diff([block_id for block_id, _ in entries], prepend=-1) > 0
    actual = zip(
        *(
            column.tolist()
            for column in find_single_edit_pairs(
                strings([word for _, word in entries]), is_block_start
            )
        )
    )
    assert sorted(actual) == [
        (i, j, len(commonprefix([left, right])))
        for (i, (left_block, left)), (j, (right_block, right)) in combinations(
            enumerate(entries), 2
        )
        if left_block == right_block and one_edit_apart(left, right)
    ]


@pytest.mark.parametrize(
    ("min_length", "min_count", "task_words"), [(5, 3, 50_000), (1, 1, 12)]
)
def test_groups_match_brute_force(
    spark, as_if_large, min_length, min_count, task_words
):
    rng = random.Random(1)
    words = {"".join(rng.choices("aabé", k=rng.randrange(1, 9))) for _ in range(1500)}
    counts = Counter(
        {word: rng.choice([1, 3, 3, 4, 6, 12, 25]) for word in sorted(words)}
    )
    counts.update(
        {None: 5, "": 5, "lonely": 3, "z" * 3000: 6, "z" * 1500 + "y" + "z" * 1500: 3}
    )
    groups_df = group_spellings(
        make_word_occurrences(spark, counts),
        min_length,
        min_count,
        task_words=task_words,
    )
    assert collect_sorted_tuples(groups_df) == brute_force(
        counts, min_length, min_count
    )


def test_resolves_roots_transitively_and_breaks_ties_by_code_point(spark):
    chain_counts = {"x" * (5 + step): 3 << step for step in range(7)}
    tied_counts = {"colour": 3, "colouz": 6, "colouÀ": 6, "nearly": 3, "nearlyy": 5}
    rows_by_word = {
        row.word: row
        for row in group_spellings(
            make_word_occurrences(spark, Counter(chain_counts | tied_counts))
        ).collect()
    }
    assert {rows_by_word[word].root for word in chain_counts} == {"x" * 11}
    assert tuple(rows_by_word["colour"]) == ("colour", "colouz", "colouz", 3, 2, 6)
    assert tuple(rows_by_word["nearly"]) == ("nearly", None, "nearly", 3, 1, None)


def test_long_common_prefix_does_not_create_oversized_blocks(spark):
    words = [
        ("samebeginning" + "".join(suffix), 3) for suffix in product("abcd", repeat=5)
    ]
    block_sizes_df = (
        _assign_word_blocks(create_local_df(spark, words, "word string, n long"), 5, 40)
        .groupBy(*_BLOCK_KEY)
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) <= 40


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Twice×2"),
        (None, "Twice×2"),
        (9, "long " * 50_000),
    ]
    actual = Counter(
        word
        for (word,) in collect_sorted_tuples(
            word_occurrences(documents(spark, rows)), "word"
        )
    )
    assert actual == Counter(
        ["one", "École", "ß", "a", "b", "nul", "byte", "here"],
        **{"twice×": 2, "long": 50_000},
    )


def test_empty_input(spark):
    assert group_spellings(word_occurrences(documents(spark, []))).collect() == []
