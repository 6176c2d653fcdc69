"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document span of the same
length contains the window if enough shingles match at those offsets (all of them, by default). With
shingles ordered by ascending corpus frequency, such a span must match one of the first few, so only
those are indexed and joined to the documents' shingles. A match determines where the candidate span
starts. Candidates that run outside the document are dropped, and the rest are verified word by word.

The index is broadcast, so documents are scanned twice and not shuffled. A benchmark above a given size
is split into blocks that are indexed sequentially.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import (
    KeySet,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ragged_range,
    factorize_rows,
    iter_bounded_slices,
)
from resettle.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    keyed,
    settle,
    unique_column_name,
    with_struct_fields,
)
from resettle.llm.text import Words, alphanumeric, chunks, shingle_hashes
from resettle.operators.numbering import add_exclusive_prefix_sum

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 50_000
_RESULT_COLUMNS = ["n_words", "hit_words", "item_ids"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to ``docs``, given a benchmark of ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``hit_words``
    lists the sorted, zero-based positions of the words covered by any matching window. ``item_ids``
    lists the benchmark items those windows come from, as sorted, distinct strings.

    Null and empty texts have no words, and long texts are never truncated. Matching depends only on the
    text, so null and duplicate ids have no effect. Benchmark rows that share an id form one item; a row
    with a null id still flags words but is not listed. An empty benchmark matches nothing. Other columns
    pass through unless they share a name with a result column, and empty input produces empty output.

    Args:
        docs: The documents to search.
        benchmark: The items to exclude from training.
        window: The number of consecutive item words per window. A shorter item forms a single window.
        containment: The fraction of a window's shingles that must match. Values below 1 allow words to differ.
        block_bytes: The maximum size of benchmark text indexed and broadcast at once, give or take one item.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be at least 1, and containment above 0 and at most 1"
        )
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text <> ''"
    )
    items = items.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    n_blocks = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        return with_struct_fields(
            docs, _search(docs, items, window, containment), _RESULT_COLUMNS
        )

    items = settle(
        add_exclusive_prefix_sum(
            items, ["item_id", F.xxhash64("text")], "size", "before"
        ),
        "benchmark",
    )
    block_results = []
    for block in range(n_blocks):
        matches = _search(
            docs,
            items.filter(f"before DIV {block_bytes} = {block}"),
            window,
            containment,
        )
        block_result = keyed(docs, matches.alias("found")).select(
            *DOCUMENT_KEY, "found.*"
        )
        block_results.append(
            settle(
                block_result.filter("size(hit_words) > 0") if block else block_result,
                "benchmark-hits",
            )
        )
    array_aggs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in _RESULT_COLUMNS[1:]
    )
    merged = (
        reduce(DataFrame.union, block_results)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("n_words").alias("n_words"), *array_aggs)
    )
    return join_results(docs, merged)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, with all columns unchanged."""
    row_column = unique_column_name(docs, "row")
    results = find_contamination(
        docs.select("doc_id", "text", F.struct("*").alias(row_column)),
        benchmark,
        window,
        containment,
    )
    return results.filter("size(hit_words) = 0").select(f"{row_column}.*")


def _search(
    docs: DataFrame, items: DataFrame, window: int, containment: float
) -> Column:
    """Build an expression that matches ``text`` against one block of items. The caller must bound the block's size."""
    spark_context = docs.sparkSession.sparkContext
    windows, tokens, token_ids = _Windows.of(
        items.select("item_id", "text").toArrow(), window
    )
    frequencies = _corpus_frequencies(docs, tokens, windows.shingle_sizes())
    prefixes = _Prefixes.of(tokens, token_ids, frequencies, containment)
    broadcast_index = spark_context.broadcast((vars(windows), vars(prefixes)))

    @F.arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _WindowMatcher(
            _Windows(**broadcast_index.value[0]), _Prefixes(**broadcast_index.value[1])
        )
        for texts in batches:
            yield pa.concat_arrays(
                [matcher.search(Words(chunk, alphanumeric)) for chunk in chunks(texts)]
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its output.
    return find_matches.asNondeterministic()("text")


def _corpus_frequencies(
    docs: DataFrame, tokens: np.ndarray, shingle_sizes: list[int]
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(tokens)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_set = KeySet(broadcast_tokens.value)
        counts = np.zeros(len(broadcast_tokens.value), np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                np.add.at(
                    counts,
                    _find_shingle_occurrences(
                        Words(chunk, alphanumeric), token_set, shingle_sizes
                    )[1],
                    1,
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen_ids, "n": counts[seen_ids]})

    totals = (
        docs.select("text")
        .mapInArrow(count_shingles, "token long, n long")
        .groupBy("token")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(tokens))


def _find_shingle_occurrences(
    words: Words, tokens: KeySet, shingle_sizes: list[int]
) -> np.ndarray:
    """Return the starting word position and token id of each shingle in the texts that appears in ``tokens``."""
    hashes = words.hashes()
    occurrences = [np.zeros((2, 0), np.int64)]
    for size in shingle_sizes:
        positions, token_ids = tokens.find(shingle_hashes(hashes, size))
        occurrences.append(
            np.stack((positions, token_ids))[
                :, positions + size <= words.offsets[words.text_of(positions) + 1]
            ]
        )
    return np.concatenate(occurrences, axis=1)


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a set of benchmark items, with their word positions and the items that contain each."""

    words: pa.Array
    starts: np.ndarray
    sizes: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, items: pa.Table, window: int
    ) -> tuple["_Windows", np.ndarray, np.ndarray]:
        """Return the windows, their sorted shingle hashes (tokens), and each window's token ids padded with -1."""
        words = Words(items["text"].combine_chunks(), alphanumeric)
        windows_per_item = np.where(
            words.counts > 0, (words.counts - window + 1).clip(min=1), 0
        )
        item_rows = sizes_to_parent_indices(windows_per_item)
        starts = ragged_range(words.offsets[:-1], windows_per_item)
        sizes = words.counts.clip(max=window)[item_rows]
        strings = words.strings()
        window_ids = factorize_rows(
            _to_padded_matrix(
                strings.dictionary_encode().indices.to_numpy(), starts, sizes, window
            )
        )
        _, first_indices = np.unique(window_ids, return_index=True)
        starts = starts[first_indices]
        sizes = sizes[first_indices]

        item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()[item_rows]
        )
        pairs = np.unique(
            (window_ids.astype(np.int64) * len(item_ids) + item_indices)[
                item_indices >= 0
            ]
        )
        pair_windows, pair_items = np.divmod(pairs, len(item_ids))
        item_offsets = sizes_to_offsets(
            np.bincount(pair_windows, minlength=len(starts))
        )
        windows = cls(strings, starts, sizes, item_offsets, pair_items, item_ids)

        word_hashes = words.hashes()
        hashes = np.zeros(len(words), np.uint64)
        for size in windows.shingle_sizes():
            item_mask = words.counts.clip(max=min(window, _SHINGLE_WORDS)) == size
            positions = ragged_range(
                words.offsets[:-1][item_mask], words.counts[item_mask] - size + 1
            )
            hashes[positions] = shingle_hashes(word_hashes, size)[positions]
        tokens, token_ids = np.unique(hashes, return_inverse=True)
        n_shingles = (sizes - _SHINGLE_WORDS + 1).clip(min=1)
        return (
            windows,
            tokens,
            _to_padded_matrix(token_ids, starts, n_shingles, n_shingles.max(initial=1)),
        )

    def shingle_sizes(self) -> list[int]:
        """Return the distinct shingle sizes in words. A window shorter than ``_SHINGLE_WORDS`` is a single shingle."""
        return np.unique(self.sizes.clip(max=_SHINGLE_WORDS)).tolist()


@dataclass(frozen=True)
class _Prefixes:
    """An inverted index from prefix shingles to their windows and offsets, plus each window's required match count."""

    tokens: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    n_needed: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        token_ids: np.ndarray,
        frequencies: np.ndarray,
        containment: float,
    ) -> "_Prefixes":
        """Index each window's k + 1 rarest shingles, where k is the number of shingles allowed to mismatch."""
        n_shingles = (token_ids >= 0).sum(axis=1)
        n_needed = np.ceil(containment * n_shingles - 1e-9).astype(np.int64).clip(min=1)
        # Break ties in corpus frequency by preferring the shingle that occurs in fewer windows.
        sort_keys = frequencies + np.bincount(
            token_ids[token_ids >= 0], minlength=len(tokens)
        ) / (token_ids.size + 1)
        rarest_first = np.argsort(
            np.append(sort_keys, np.inf)[token_ids], axis=1, kind="stable"
        )
        window_ids, ranks = np.nonzero(
            np.arange(token_ids.shape[1]) <= (n_shingles - n_needed)[:, None]
        )
        offsets = rarest_first[window_ids, ranks]
        order = np.argsort(token_ids[window_ids, offsets])
        prefix_token_ids, n_windows = np.unique(
            token_ids[window_ids, offsets], return_counts=True
        )
        return cls(
            tokens[prefix_token_ids],
            sizes_to_offsets(n_windows),
            window_ids[order],
            offsets[order],
            n_needed,
        )


class _WindowMatcher:
    """Looks up texts in the prefix index for one block of windows and verifies the candidates."""

    def __init__(self, windows: _Windows, prefixes: _Prefixes):
        self._windows, self._prefixes = windows, prefixes
        self._tokens = KeySet(prefixes.tokens)
        self._shingle_sizes = windows.shingle_sizes()

    def search(self, words: Words) -> pa.StructArray:
        """Return each text's word count, matched word positions and matching item ids."""
        windows = self._windows
        n_texts = len(words.counts)
        n_items = len(self._windows.item_ids)
        is_hit = np.zeros(len(words), bool)
        pairs = np.zeros(0, np.int64)
        for starts, window_ids in self._candidates(words):
            is_match = self._verify(words, starts, window_ids)
            starts = starts[is_match]
            window_ids = window_ids[is_match]
            is_hit[ragged_range(starts, windows.sizes[window_ids])] = True
            n_windows = len(windows.starts)
            text_indices, window_ids = np.divmod(
                np.unique(words.text_of(starts) * n_windows + window_ids), n_windows
            )
            items_per_window = (
                windows.item_offsets[window_ids + 1] - windows.item_offsets[window_ids]
            )
            item_indices = windows.items[
                ragged_range(windows.item_offsets[window_ids], items_per_window)
            ]
            pairs = np.union1d(
                pairs,
                np.repeat(text_indices, items_per_window) * n_items + item_indices,
            )

        hit_indices = np.flatnonzero(is_hit)
        hit_texts, (pair_texts, pair_items) = words.text_of(hit_indices), np.divmod(
            pairs, n_items
        )
        positions = (hit_indices - words.offsets[hit_texts]).astype(np.int32)
        hit_words = to_list_array(positions, np.bincount(hit_texts, minlength=n_texts))
        item_ids = to_list_array(
            windows.item_ids.take(pair_items),
            np.bincount(pair_texts, minlength=n_texts),
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], _RESULT_COLUMNS
        )

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and window ids for spans that match a prefix shingle and fit in one text."""
        prefixes = self._prefixes
        positions, token_ids = _find_shingle_occurrences(
            words, self._tokens, self._shingle_sizes
        )
        n_windows = prefixes.bounds[token_ids + 1] - prefixes.bounds[token_ids]
        for batch in iter_bounded_slices(n_windows, _CANDIDATE_BATCH_SIZE):
            postings = ragged_range(prefixes.bounds[token_ids[batch]], n_windows[batch])
            match_positions = np.repeat(positions[batch], n_windows[batch])
            window_ids = prefixes.windows[postings]
            starts = match_positions - prefixes.offsets[postings]
            text_indices = words.text_of(match_positions)
            ends = starts + self._windows.sizes[window_ids]
            in_bounds = (starts >= words.offsets[text_indices]) & (
                ends <= words.offsets[text_indices + 1]
            )
            yield starts[in_bounds], window_ids[in_bounds]

    def _verify(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Check whether each span matches enough of its window's shingles, comparing words rather than hashes."""
        sizes = self._windows.sizes[window_ids]
        expected = self._windows.words.take(
            ragged_range(self._windows.starts[window_ids], sizes)
        )
        is_mismatch = pc.not_equal(
            words.strings(ragged_range(starts, sizes)), expected
        ).to_numpy(zero_copy_only=False)
        cumulative_mismatches = sizes_to_offsets(is_mismatch)
        shingle_sizes = sizes.clip(max=_SHINGLE_WORDS)
        span_indices = sizes_to_parent_indices(sizes - shingle_sizes + 1)
        shingle_starts = ragged_range(
            sizes_to_offsets(sizes)[:-1], sizes - shingle_sizes + 1
        )
        shingle_matches = (
            cumulative_mismatches[shingle_starts + shingle_sizes[span_indices]]
            == cumulative_mismatches[shingle_starts]
        )
        return (
            np.bincount(span_indices, shingle_matches, len(starts))
            >= self._prefixes.n_needed[window_ids]
        )


def _to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Copy slices of ``values`` into the rows of a matrix, right-padded with -1."""
    matrix = np.full((len(starts), width), -1, np.int32)
    for column in range(width):
        row_mask = sizes > column
        matrix[row_mask, column] = values[starts[row_mask] + column]
    return matrix
