"""Run each query on Parquet tables and compare its output with a pure Python reference. All text is synthetic."""

import hashlib
import math
import os
import zlib
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from resettle.llm import queries
from tests.llm import (
    test_chat,
    test_decontamination,
    test_exact_dedup,
    test_jaccard,
    test_line_dedup,
)
from tests.llm import test_substring_dedup as test_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    ascii_lower_bytes,
    generate_text,
    records,
)
from tests.support import collect_sorted_tuples

SHORT_WORDS = " ".join(f"a{n}" for n in range(55))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(n, 60)}\nAll rights reserved\n{generate_text(-n, n)}"
        for n in range(30)
    ),
    *(
        generate_text(50, 200),
        generate_text(50, 200).replace("w", "W"),
        replace_random_words(generate_text(50, 200), 0, 1),
    ),
    *(
        f"{generate_text(60 + n, 20)} {SHORT_WORDS} {generate_text(70 + n, 20)}"
        for n in range(2)
    ),
    *("a " * 2048, "a " * 2049),
]
ROWS = [(11 * n, text) for n, text in enumerate(TEXTS)]
SOURCES = dict(zip(dict(ROWS), cycle(["web", "web", "web", "Books", "é", None])))
ITEMS = [
    (10, generate_text(3, 14)),
    (9, generate_text(3, 11)),
    (8, "rights reserved w0"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    turns = [
        (1, 0, "user", "hi"),
        (2, 0, "user", "hi"),
        (2, 1, "assistant", "hello"),
        (3, 0, "user", "bye"),
    ]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "source": SOURCES[doc_id]}
            for doc_id, text in ROWS
        ],
        "benchmark": [{"item_id": item_id, "text": text} for item_id, text in ITEMS],
        "conversations": [
            dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_line_dedup_output(spark, folder):
    cleaned = test_line_dedup.brute_force(ROWS)
    expected = [
        (doc_id, *counts, sha256((text or "").encode()))
        for doc_id, text, *counts in cleaned
    ]
    assert collect_sorted_tuples(queries.line_dedup(spark, folder)) == expected


def test_substring_dedup_output(spark, folder):
    cleaned = list(test_substrings.brute_force(ROWS, 400))
    expected = []
    repeated_positions = test_substrings.find_repeated_word_positions(
        [deduped_text.lower() for *_, deduped_text in cleaned], 51
    )
    for (doc_id, spans, deduped_text), positions in zip(cleaned, repeated_positions):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped_text) + removed_bytes,
                removed_bytes,
                len(spans),
                sha256(deduped_text),
                len(positions),
                bool(spans or positions),
            )
        )
    assert collect_sorted_tuples(queries.substring_dedup(spark, folder)) == expected
    assert {(False, False), (True, False), (False, True)} <= {
        (row[2] > 0, row[5] > 0) for row in expected
    }


def test_chat_formatting_output(spark, folder):
    greeting = test_chat.render_chatml(("user", "hi"), ("assistant", "hello"))
    farewell = test_chat.render_chatml(("user", "bye"))
    assert collect_sorted_tuples(
        queries.chat_formatting(spark, folder), "conv_id", "text"
    ) == [(2, greeting), (3, farewell)]


def test_lm_scoring_output(spark, folder):
    tokens = {doc_id: [*ascii_lower_bytes(text).split(), None] for doc_id, text in ROWS}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    actual = records(queries.lm_scoring(spark, folder))
    assert (
        held_out_ids
        and {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
        and len(actual) == len(ROWS)
    )
    for row in actual:
        frequencies = [counts[token] for token in tokens[row["doc_id"]]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["train_tokens"] == counts.total() and row["score"] < 0
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert row["base_score"] == pytest.approx(base_score)


def test_decontamination_output(spark, folder):
    reference_rows = test_decontamination.brute_force(ROWS, ITEMS)
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in reference_rows
    ]
    assert (
        collect_sorted_tuples(queries.decontamination(spark, folder)) == expected
        and max(row[3] for row in expected) == 2
    )


def test_jaccard_join_output(spark, folder):
    actual = collect_sorted_tuples(
        queries.jaccard_join(spark, folder),
        "doc_id",
        "n_shingles",
        "component_id",
        "group_size",
    )
    assert actual == list(test_jaccard.brute_force(ROWS, 5, 75))


def test_exact_dedup_output(spark, folder):
    assert collect_sorted_tuples(queries.exact_dedup(spark, folder)) == [
        row[:5] for row in test_exact_dedup.brute_force(ROWS)
    ]


def test_token_counts_output(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(ROWS, counts)
    ]
    assert collect_sorted_tuples(
        queries.token_counts(spark, folder)
    ) == expected and counts[-2:] == [2048, 2049]


def test_source_mixing_output(spark, folder):
    sizes = {doc_id: len(ascii_lower_bytes(text).split()) for doc_id, text in ROWS}
    totals = Counter()
    for doc_id, size in sizes.items():
        totals[SOURCES[doc_id]] += size
    weights, targets = dict(zip(["Books", "web", "é", None], cycle([3, 1, 2]))), {}
    while weights:
        words_per_weight = (
            Fraction(3, 2) * totals.total() - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2 * totals[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * totals[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    actual = collect_sorted_tuples(queries.source_mixing(spark, folder))
    sampled_totals = Counter()
    for doc_id, size, source_size, target, sampled_size, _ in actual:
        assert (size, source_size) == (
            sizes[doc_id],
            totals[SOURCES[doc_id]],
        ) and sampled_size in (0, size, 2 * size)
        assert target == pytest.approx(float(targets[SOURCES[doc_id]]))
        sampled_totals[SOURCES[doc_id]] += sampled_size
    assert [row[0] for row in actual] == list(sizes)
    for source, target in targets.items():
        assert (
            abs(sampled_totals[source] - target)
            <= max(size for doc_id, size in sizes.items() if SOURCES[doc_id] == source)
            / 2
        )
