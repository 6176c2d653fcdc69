"""Test token IDs against the tokenizers library, bin packing against exact optima, and sequence packing round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from resettle.llm import queries, token_ids
from resettle.llm.bin_packing import plan_bins, solve_configurations
from resettle.llm.packing import (
    tokenize_into_pieces,
    pack_documents,
    assign_pieces_to_sequences,
)
from resettle.llm.token_ids import Encoder
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    generate_text,
    records,
    strings,
)
from tests.support import largest_partition_fraction, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,aZé日😀1²",
    "  ",
    "'s",
    "'ll",
    "word",
    "é",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_bytes())


def encode_token_ids(text, name="byte_bpe_50k.json"):
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_gapless(placements, capacity):
    """Assert that ``(bin, offset, length)`` placements are contiguous and within capacity, and return the bin count."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    assert sorted(bins) == list(range(len(bins)))
    assert all(sum(lengths) <= capacity for lengths in bins.values())
    return len(bins)


def count_bins_used(lengths, capacity, n_groups=256):
    plan = plan_bins(Counter(lengths), capacity, n_groups)
    bin_ids, offsets = plan.place(np.arange(len(lengths)))
    assert plan.n_bins == assert_gapless(
        zip(bin_ids.tolist(), offsets.tolist(), sorted(lengths)[::-1]), capacity
    )
    return plan.n_bins


def optimal_bin_count(lengths, capacity):
    """Compute the minimum bin count using dynamic programming over item subsets."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, sizes = encoder(name).encode(strings(texts))
    expected = [encode_token_ids(text, name) for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    name = "byte_bpe_50k.json"
    texts = ["one\n\n", "two\n\n ", "three"]
    ids, _ = encoder(name).encode(strings(texts))
    assert ids.tolist() == [
        token for text in texts for token in encode_token_ids(text, name)
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", 2000)
    small_cache_encoder = Encoder(Path(tokenizer_file()).read_bytes())
    for text in (generate_text(seed, 300, 200) for seed in range(5)):
        assert small_cache_encoder.encode(strings([text]))[
            0
        ].tolist() == encode_token_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=10), st.sampled_from([1, 3, 256]))
def test_small_plans_are_valid_and_near_optimal(lengths, n_groups):
    n_bins = count_bins_used(lengths, 24, n_groups)
    assert n_groups < len(lengths) or n_bins <= optimal_bin_count(lengths, 24) + 1


def test_configuration_lp_outperforms_best_fit_decreasing():
    # On these lengths, best-fit decreasing uses 11 bins for every 9 in the optimal packing.
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_bins_used(lengths, 100, n_groups=50) == 900


def test_configuration_lp_finds_fractional_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    configurations, bin_counts = solve_configurations(sizes, demands, 100)
    assert (configurations @ sizes <= 100).all()
    assert bin_counts @ configurations == pytest.approx(demands)
    assert bin_counts.sum() == pytest.approx(452.25)


def test_padding_is_low_for_realistic_document_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(20_000)]
    assert count_bins_used(lengths, 2048) <= 1.002 * sum(lengths) / 2048


def test_plan_size_does_not_grow_with_item_count():
    histogram = {length: 10**10 // length for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    assert len(plan.first_ranks) < 20_000
    assert (
        plan.n_bins <= 1.001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("resettle.llm.packing._BATCH_BYTES", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "one<|endoftext|> two",
        generate_text(0, 20_000),
    ]
    texts += [generate_text(n, n) for n in range(30)]
    rows = [*enumerate(texts), (None, "no id"), *[(900, "repeated")] * 3]
    pieces_by_doc = defaultdict(list)
    for sequence in records(
        pack_documents(documents(spark, rows), tokenizer_file(), 64, end_id=50256)
    ):
        ids, lengths = np.frombuffer(sequence["ids"], "<u4").tolist(), [
            piece["length"] for piece in sequence["pieces"]
        ]
        assert [*(piece["offset"] for piece in sequence["pieces"]), len(ids)] == [
            0,
            *accumulate(lengths),
        ]
        assert sequence["n_tokens"] == len(ids) <= 64
        for offset, doc_id, piece_index, start, length in (
            piece.values() for piece in sequence["pieces"]
        ):
            assert piece_index == 0 or length == 64
            pieces_by_doc[doc_id].append((start, ids[offset : offset + length]))
    reconstructed = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*encode_token_ids(text), 50256] * rows.count((doc_id, text))
        for doc_id, text in rows
    }


def test_placement_is_independent_of_partitioning_and_avoids_length_skew(
    spark, as_if_large
):
    rows = [(n, 0, 0, 7 if n % 2 else n % 50 + 1, -1) for n in range(4000)]
    pieces_df = documents(
        spark, rows, "doc_id long, text_hash long, piece int, length long, offset long"
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, 50)
    assert_passed_through(records(assigned_df))
    assert_gapless(
        collect_sorted_tuples(assigned_df, "sequence_id", "offset", "length"), 50
    )
    assert collect_sorted_tuples(
        assigned_df.drop(*COLLIDING_COLUMNS)
    ) == collect_sorted_tuples(
        assign_pieces_to_sequences(pieces_df.repartition(5), 50).drop(
            *COLLIDING_COLUMNS
        )
    )
    assert largest_partition_fraction(assigned_df) < 0.3


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_pieces_to_sequences(
            tokenize_into_pieces(
                documents(spark, [(1, generate_text(0, 9))]), tokenizer_file(), 8
            ),
            4,
        )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).collect() == []


def test_sequence_packing_query_returns_all_pieces_of_sample_documents(spark, data_dir):
    expected = []
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        ids = np.array([*encode_token_ids(doc["text"]), 0], "<u4")
        bounds = [0, *range(len(ids), 0, -2048)[::-1]]
        for piece_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    result_df = queries.sequence_packing(spark, str(data_dir / "sf0.01"))
    assert collect_sorted_tuples(
        result_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    n_sequences = assert_gapless(
        collect_sorted_tuples(result_df, "sequence_id", "offset", "length"), 2048
    )
    assert n_sequences <= 1.01 * sum(length for *_, length, _ in expected) / 2048
