import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resettle.llm.text import Words, alphanumeric, fold_case, not_space
from tests.llm.support import EDGE_CASE_TEXTS, documents, ascii_lower_bytes, strings

PATTERNS = {
    not_space: rb"[^\x20\x09-\x0D]+",
    alphanumeric: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.none() | st.text("aaaaAb \n\x00_é", max_size=60), max_size=6),
    st.sampled_from(list(PATTERNS)),
)
def test_words_match_regex_and_hash_without_collisions(texts, rule):
    expected = [re.findall(PATTERNS[rule], ascii_lower_bytes(text)) for text in texts]
    words = Words(strings(["sliced off", *texts])[1:], rule)
    all_words = [word.decode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


@settings(max_examples=60, deadline=None)
@given(st.text("aaaAb é", max_size=80), st.integers(1, 8))
def test_stem_hashes_do_not_collide_with_other_stems_or_words(text, stem_length):
    words = Words(strings([text]))
    expected = {
        i: word[:stem_length]
        for i, word in enumerate(ascii_lower_bytes(text).split())
        if len(word) > stem_length
    }
    positions, hashes = words.stems(stem_length)
    assert positions.tolist() == list(expected)
    assert (
        len(set(expected.values()))
        == len(set(hashes))
        == len(set(zip(expected.values(), hashes)))
    )
    assert set(hashes).isdisjoint(words.hashes())


def test_fold_case_lowercases_only_ascii_letters(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "PLAIN Text", "".join(map(chr, range(0x600)))]
    df = documents(spark, list(enumerate(texts))).select(
        "doc_id", fold_case(F.col("text"))
    )
    assert dict(df.collect()) == {
        doc_id: ascii_lower_bytes(text).decode() for doc_id, text in enumerate(texts)
    }
