import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resettle.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_substrings,
)
from resettle.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    ascii_lower_bytes,
    generate_text,
    records,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
    st.lists(st.integers(0, 5), max_size=30),
)
def test_suffixes_are_sorted(pattern, repeats, tail):
    symbols = pattern * repeats + tail
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    results = records(
        remove_repeated_substrings(documents(spark, rows), length, **options)
    )
    spans = [
        tuple((span["start"], span["end"]) for span in row["removed_spans"])
        for row in results
    ]
    actual = Counter(
        (row["doc_id"], doc_spans, row["kept_bytes"])
        for row, doc_spans in zip(results, spans)
    )
    assert actual == Counter(brute_force(rows, length))
    assert_passed_through(results)


@pytest.mark.parametrize("task_segments", [2048, 12])
def test_removes_long_repeats_at_any_position(spark, task_segments):
    passage = generate_text(1, 60)
    base = generate_text(2, 400)
    digits = "".join(map(str, range(1000, 1300)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(100 + n, 40)} {passage} {generate_text(200 + n, 40)}"
            for n in range(30)
        ),
        *(replace_random_words(base, n, 4) for n in range(4)),
        f"{generate_text(3, 50)} and again {generate_text(3, 50)}",
        *(
            f"<{digits[:400]}>",
            f"[{digits[:400]}]",
            f"<{digits[400:799]}>",
            f"[{digits[400:799]}]",
        ),
        *(digits[800:1000], digits[1000:], digits[800:]),
        *(
            "x" * 400,
            "y" * 401,
            f"{generate_text(4, 50)}{'ab' * 3000}{generate_text(5, 50)}",
            generate_text(6, 9) * 30,
        ),
        f"{generate_text(7, 8000)} {base[:900]}",
    ]
    rows = [
        *enumerate(texts),
        (None, f"{base[2000:2600]}!"),
        (0, generate_text(8, 80)),
        *[(99, generate_text(9, 80))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 400, task_segments=task_segments)


def test_removes_short_repeats_with_small_alphabet(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, 14, task_segments=30)


def find_repeated_word_positions(texts, min_words):
    """Return the word positions covered by a repeated n-gram in each text. Expects lowercased bytes."""
    tokenized = [tuple(text.split()) for text in texts]
    ngrams = [
        [words[i : i + min_words] for i in range(len(words) - min_words + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [
        {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(min_words)
        }
        for doc_ngrams in ngrams
    ]


def test_finds_passages_over_fifty_words_regardless_of_byte_length(spark, monkeypatch):
    monkeypatch.setattr("resettle.llm.substring_dedup._BATCH_BYTES", 3000)
    passage = " ".join(f"a{n}" for n in range(51))
    too_short = " ".join(f"b{n}" for n in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper().replace(" ", " \n"),
        "la " * 500,
        f"{generate_text(1, 9000)} {passage} {too_short} {passage}",
    ]
    texts += [
        f"{generate_text(10 + n, 7 * n)} {passage if n % 2 else too_short} {generate_text(30 + n, 9)}"
        for n in range(12)
    ]
    rows = [
        *enumerate(texts),
        (None, replace_random_words(generate_text(1, 400), 0, 5)),
    ]
    results = {
        row["doc_id"]: row
        for row in records(
            find_repeated_passages(documents(spark, rows), task_segments=3)
        )
    }
    for (doc_id, _), expected in zip(
        rows,
        find_repeated_word_positions([ascii_lower_bytes(text) for _, text in rows], 51),
    ):
        passages = results[doc_id]["passages"] if doc_id in results else []
        assert [
            i for span in passages for i in range(span["start"], span["end"])
        ] == sorted(expected)
        assert not passages or results[doc_id]["n_passage_words"] == len(expected)


def test_overwrites_existing_output_columns(spark):
    docs_df = documents(
        spark,
        [(1, "text", 5, 6)],
        "doc_id long, text string, kept_bytes int, Removed_Spans int",
    )
    (row,) = records(remove_repeated_substrings(docs_df))
    assert (row["kept_bytes"], row["removed_spans"]) == (b"text", [])


def test_empty_input(spark):
    assert records(remove_repeated_substrings(documents(spark, []))) == []
    assert records(find_repeated_passages(documents(spark, []))) == []
