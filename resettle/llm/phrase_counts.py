"""Count all frequent phrases exactly, in two passes that avoid shuffling the text of rare phrases.

1. Each block of texts counts its phrases by fingerprint and hash-partitions the counts. Blocks cannot prune
   locally, because a phrase can be frequent overall while occurring only once per block. Each partition's
   task merges the counts into one Misra-Gries summary and returns the candidate fingerprints to the blocks
   that sent them.
2. Each block counts the candidate phrases by their actual words, and each partition sums the partial counts.

Fingerprint collisions can only add false candidates, so fingerprints can be short. A block sends one counter
per phrase and group, regardless of phrase frequency or group size. Nothing is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64
from resettle.llm.corpus import (
    BLOCK_BYTES,
    group_round_robin,
    assign_blocks,
    keyed,
    settle,
    workspace,
)
from resettle.llm.misra_gries import Summary, required_capacity
from resettle.llm.text import Words, byte_class, chunks, raw_bytes

# Phrase delimiters end a phrase; spaces only separate the words within one.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"

_FINGERPRINT_BYTES = 3
_FINGERPRINT_BITS = 8 * _FINGERPRINT_BYTES
_EXACT_COUNT_DTYPE = "<u4"

# Merge batch size, as a multiple of the summary's capacity. Fewer merges give a smaller error.
_MERGE_RATIO = 8


def count_frequent_phrases(
    docs: DataFrame,
    group: Column,
    min_count: int = 100,
    max_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(group, phrase, n_words, count)`` for each phrase occurring at least ``min_count`` times in a group.

    A-Z is lowercased and text is split into segments at ``.,;:!?`` and line breaks. A phrase is up to
    ``max_words`` consecutive words in one segment, joined by single spaces. Overlapping occurrences are all
    counted. The empty phrase occurs before every word, so its count is the group's total word count.

    Null text is treated as empty. Text is never truncated. Every row is counted regardless of its id,
    including duplicates. Other columns are ignored. Empty input gives empty output.

    Args:
        docs: Input documents.
        group: Grouping expression, cast to string. Null is treated as a separate group.
        min_count: Minimum number of occurrences for a phrase to be returned.
        max_words: Maximum number of words in a phrase.
        block_bytes: Approximate bytes of text a task holds in memory at once. Does not affect the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    with workspace(docs.sparkSession, "frequent-phrases") as persist_result:
        texts, n_blocks = assign_blocks(
            keyed(docs, "text", group.cast("string").alias("group")), block_bytes
        )
        blocks = group_round_robin(
            texts.select("block", "text", "group", F.xxhash64("group").alias("seed")),
            "block",
            n_blocks,
        )
        counter = _PhraseCounter(n_blocks, min_count, max_words)

        schema = "block int, partition int, fingerprints binary, counts binary"
        fingerprint_counts = blocks.applyInArrow(
            lambda block: counter.by_fingerprint(block), schema
        )
        partitions = group_round_robin(fingerprint_counts, "partition", n_blocks)
        schema = "block int, partition int, fingerprints binary"
        candidates = settle(
            partitions.applyInArrow(
                lambda partial_counts: counter.survivors(partial_counts), schema
            ),
            "survivors",
        )

        schema = "partition int, group string, phrases string, counts binary"
        blocks_with_candidates = blocks.cogroup(
            group_round_robin(candidates, "block", n_blocks)
        )
        exact_counts = blocks_with_candidates.applyInArrow(
            lambda block, block_candidates: counter.by_words(block, block_candidates),
            schema,
        )
        schema = "group string, phrase string, n_words int, count long"
        return persist_result(
            group_round_robin(exact_counts, "partition", n_blocks).applyInArrow(
                lambda partial_counts: counter.frequent(partial_counts), schema
            )
        )


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side counting steps. A phrase key packs the hash partition (high bits) and fingerprint (low bits)."""

    n_partitions: int
    min_count: int
    max_words: int

    def by_fingerprint(self, block: pa.Table) -> pa.Table:
        """Count a block's phrases by fingerprint, returning one row per hash partition.

        Counts are capped at ``min_count``, since this pass only checks whether they reach the threshold.
        """
        key_chunks = [
            keys[is_valid]
            for words, seeds in _read(block)
            for keys, is_valid in self._cells(words, seeds)
        ]
        keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        offsets = np.searchsorted(
            keys, np.arange(self.n_partitions + 1) << _FINGERPRINT_BITS
        )
        columns = {
            "block": pa.repeat(block["block"][0], self.n_partitions),
            "partition": np.arange(self.n_partitions, dtype=np.int32),
            "fingerprints": _to_binary_array(_low_bytes(keys), offsets),
            "counts": _to_binary_array(
                counts.clip(max=self.min_count).astype(self._count_type), offsets
            ),
        }
        return pa.table(columns).filter(np.diff(offsets) > 0)

    def survivors(self, partial_counts: pa.Table) -> pa.Table:
        """Filter one partition's rows to the candidate fingerprints that its summary cannot rule out."""
        fingerprints, offsets = _decode_fingerprints(partial_counts)
        counts = raw_bytes(partial_counts["counts"].combine_chunks())[0].view(
            self._count_type
        )
        capacity = required_capacity(int(counts.sum()), self.min_count)
        summary = Summary()
        for start in range(0, len(counts), _MERGE_RATIO * capacity):
            batch_slice = slice(start, start + _MERGE_RATIO * capacity)
            summary = summary.merge(
                Summary(fingerprints[batch_slice], counts[batch_slice]), capacity
            )
        candidate_indices = np.flatnonzero(
            np.isin(fingerprints, summary.may_reach(self.min_count), kind="table")
        )
        offsets = np.searchsorted(candidate_indices, offsets)
        candidates = _to_binary_array(
            _low_bytes(fingerprints[candidate_indices]), offsets
        )
        return (
            partial_counts.select(["block", "partition"])
            .append_column("fingerprints", candidates)
            .filter(np.diff(offsets) > 0)
        )

    def by_words(self, block: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return a block's exact counts, one row per hash partition and group, with newline-delimited phrases."""
        phrase_counts = pa.concat_tables(self._count_survivors(block, candidates))
        phrase_counts = phrase_counts.sort_by(
            [("partition", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        partitions = phrase_counts["partition"].to_numpy()
        text_indices = phrase_counts["text"].to_numpy()
        run_starts = np.flatnonzero(
            np.diff(partitions, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        offsets = np.append(run_starts, len(phrase_counts))
        columns = {
            "partition": partitions[run_starts].astype(np.int32),
            "group": block["group"].take(text_indices[run_starts]),
            "phrases": pc.binary_join(
                to_list_array(
                    phrase_counts["phrase"].combine_chunks(), np.diff(offsets)
                ),
                "\n",
            ),
            "counts": _to_binary_array(
                phrase_counts["count"].to_numpy().astype(_EXACT_COUNT_DTYPE), offsets
            ),
        }
        return pa.table(columns)

    def frequent(self, partial_counts: pa.Table) -> pa.Table:
        """Sum one partition's exact counts and return the phrases that reach ``min_count``."""
        phrase_lists = pc.split_pattern(
            partial_counts["phrases"].combine_chunks(), "\n"
        )
        counts = (
            raw_bytes(partial_counts["counts"].combine_chunks())[0]
            .view(_EXACT_COUNT_DTYPE)
            .astype(np.int64)
        )
        exploded = pa.table(
            {
                "group": partial_counts["group"].take(
                    phrase_lists.value_parent_indices()
                ),
                "phrase": phrase_lists.flatten(),
            }
        )
        totals = (
            exploded.append_column("n", [counts])
            .group_by(exploded.column_names, False)
            .aggregate([("n", "sum")])
        )
        totals = totals.filter(totals["n_sum"].to_numpy() >= self.min_count)
        n_words = pc.count_substring_regex(totals["phrase"], "[^ ]+")
        columns = {
            "group": totals["group"],
            "phrase": totals["phrase"],
            "n_words": n_words,
            "count": totals["n_sum"],
        }
        return pa.table(columns)

    def _count_survivors(
        self, block: pa.Table, candidates: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield, for each length, the counts of candidate phrases whose subphrases are all candidates too.

        Each group is identified by the index of its first text. Phrases are dictionary-encoded by
        prefix id and last word rather than by hash, so collisions cannot affect the counts.
        """
        words, sizes, keys_by_length = self._read_whole(block)
        max_lengths = _max_candidate_lengths(keys_by_length, candidates)
        vocabulary = words.dictionary_encode()
        word_ids = vocabulary.indices.to_numpy()
        vocab_size = len(vocabulary.dictionary)
        group_ids = (
            block["group"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )

        starts = np.arange(len(words))
        phrase_ids = np.repeat(group_ids, sizes)
        text_indices = np.unique(group_ids, return_index=True)[1]
        phrases = pa.repeat("", len(text_indices))
        partitions = block["seed"].to_numpy()[text_indices] % self.n_partitions
        for n_words in range(self.max_words + 1):
            if n_words:
                can_extend = max_lengths[starts] >= n_words
                starts = starts[can_extend]
                pairs = pa.array(
                    phrase_ids[can_extend] * np.int64(vocab_size)
                    + word_ids[starts + n_words - 1]
                ).dictionary_encode()
                prefix_ids, last_word_ids = np.divmod(
                    pairs.dictionary.to_numpy(), vocab_size
                )
                phrase_ids = pairs.indices.to_numpy()
                text_indices = text_indices[prefix_ids]
                last_words = vocabulary.dictionary.take(last_word_ids)
                phrases = pc.binary_join_element_wise(
                    phrases.take(prefix_ids), last_words, " " if n_words > 1 else ""
                )
                partitions = np.empty(len(text_indices), np.int64)
                partitions[phrase_ids] = (
                    keys_by_length[n_words - 1][starts] >> _FINGERPRINT_BITS
                )
            counts = np.bincount(phrase_ids, minlength=len(text_indices))
            yield pa.table(
                {
                    "partition": partitions,
                    "text": text_indices,
                    "phrase": phrases,
                    "count": counts,
                }
            )

    def _read_whole(
        self, block: pa.Table
    ) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
        """Return a block's words, word counts per text, and phrase keys by length and start word (-1 if invalid)."""
        strings, sizes, key_chunks = [], [], []
        for words, seeds in _read(block):
            strings.append(words.strings().cast(pa.string()))
            sizes.append(words.counts)
            key_chunks.append(
                [
                    np.where(is_valid, keys, -1)
                    for keys, is_valid in self._cells(words, seeds)
                ]
            )
        return (
            pa.concat_arrays(strings),
            np.concatenate(sizes),
            [np.concatenate(keys) for keys in zip(*key_chunks)],
        )

    def _cells(
        self, words: Words, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each length, the key of the phrase starting at each word and whether it fits in its segment."""
        words_remaining = words.left_before(byte_class(_PHRASE_DELIMITERS))
        word_hashes = words.hashes()
        hashes = np.repeat(seeds.view(np.uint64), words.counts)
        for n_words in range(1, self.max_words + 1):
            hashes = mix64(hashes * GOLDEN_RATIO_64 + np.roll(word_hashes, 1 - n_words))
            partitions = (hashes >> 32) * np.uint64(self.n_partitions) >> 32
            keys = partitions << _FINGERPRINT_BITS | hashes & (
                (1 << _FINGERPRINT_BITS) - 1
            )
            yield keys.view(np.int64), words_remaining >= n_words

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)


def _read(block: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """Tokenize a block in chunks, yielding each chunk's words and the group hash of each of its texts."""
    seeds = block["seed"].to_numpy()
    is_word_byte = byte_class(_PHRASE_DELIMITERS + _SPACES, negated=True)
    for texts in chunks(block["text"]):
        yield Words(texts, is_word_byte), seeds[: len(texts)]
        seeds = seeds[len(texts) :]


def _max_candidate_lengths(
    keys_by_length: list[np.ndarray], candidates: pa.Table
) -> np.ndarray:
    """Return, for each start word, the length of the longest candidate whose subphrases are all candidates too."""
    fingerprints, offsets = _decode_fingerprints(candidates)
    partitions = np.repeat(
        candidates["partition"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    candidate_keys = pa.array(partitions << _FINGERPRINT_BITS | fingerprints)
    starts = np.arange(len(keys_by_length[0]))
    max_lengths = np.zeros(len(keys_by_length[0]) + 1, np.int32)
    for n_words, keys in enumerate(keys_by_length, 1):
        starts = starts[
            pc.is_in(keys[starts], candidate_keys).to_numpy(zero_copy_only=False)
        ]
        max_lengths[starts] = n_words
        starts = starts[max_lengths[starts + 1] == n_words]
    return max_lengths


def _low_bytes(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :_FINGERPRINT_BYTES]
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values, or rows of values, between consecutive offsets into the elements of a binary array."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    buffers = [
        None,
        pa.py_buffer((offsets * width).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_fingerprints(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all rows as a flat array, along with the row offsets."""
    data, offsets = raw_bytes(rows["fingerprints"].combine_chunks())
    padded = np.zeros((len(data) // _FINGERPRINT_BYTES, 4), np.uint8)
    padded[:, :_FINGERPRINT_BYTES] = data.reshape(-1, _FINGERPRINT_BYTES)
    return padded.view("<i4").ravel(), offsets // _FINGERPRINT_BYTES
