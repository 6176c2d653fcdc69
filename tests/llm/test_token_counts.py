import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from resettle.llm import token_counts
from resettle.llm.token_counts import count_tokens
from resettle.store import TableStore
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, records

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> <s> they 're",
    "e\u0301 e \u0301 a\xa0b\u2028b\x1cc\x85d 12345 ... ΟΔΟΣ Σ",
    "two  words",
    " two\r\nwords\n",
    generate_text(1, 5000),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_counts_match_library(spark, rows, name, cache_dir=None):
    path = tokenizer_file(name)
    texts = [text or "" for _, text in rows]
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        encoded = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    actual = (
        count_tokens(documents(spark, rows), path, cache_dir)
        .drop("text_hash")
        .collect()
    )
    expected = [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encoded)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_each_text_is_encoded_once_per_tokenizer(spark, tmp_path):
    def count_cached_rows():
        return TableStore(spark, tmp_path).read("token_counts").count()

    rows = [*enumerate(TEXTS), (None, "one"), (4, "one")]
    assert_counts_match_library(spark, rows, "word_bpe_49k.json", tmp_path)
    assert count_cached_rows() == 8
    assert_counts_match_library(
        spark,
        [(1, "two\twords"), (2, "new"), (3, "new")],
        "word_bpe_49k.json",
        tmp_path,
    )
    assert count_cached_rows() == 9
    # These two tokenizers are whitespace-sensitive, so texts that differ only in whitespace are cached separately.
    for n_before, name in ((9, "byte_bpe_50k.json"), (21, "piece_bpe_32k.model")):
        assert_counts_match_library(spark, rows, name, tmp_path)
        assert count_cached_rows() == n_before + 12


def test_counts_are_correct_after_word_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 100)
    rows = [
        (n, f"{generate_text(n, 8000, vocabulary=100)} {'long' * 30}")
        for n in range(12)
    ]
    assert_counts_match_library(spark, rows, "word_bpe_49k.json")


def test_empty_input(spark):
    assert (
        records(count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")))
        == []
    )


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.txt")
