"""Build the sparse document-shingle incidence matrix and multiply blocks of its rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from resettle.llm.arrays import (
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ragged_range,
)
from resettle.llm.corpus import DOCUMENT_KEY, group_round_robin, assign_blocks
from resettle.llm.text import Words, chunks, shingle_hashes

_COUNTS_SCHEMA = "block int, shard int, keys array<int>, counts array<int>"
_ROW_SCHEMA = "doc_id long, text_hash long, size long, anchor long, columns array<long>, typicality double"

# Columns with more than _SPARSE_ENTRIES entries use dense multiplication, in panels of _PANEL_COLUMNS columns.
_SPARSE_ENTRIES = 4
_PANEL_COLUMNS = 2048


def build_incidence_rows(
    texts: DataFrame, n_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each keyed text's shingle set ``size`` and the fields needed for a join at ``percent`` similarity.

    ``columns`` lists the hashes of the shingles that may also occur in another text, rarest first.
    ``anchor`` is the minimum hash among the most frequent of them, so similar texts usually share an anchor.
    ``typicality`` is the mean log frequency of the text's shingles. A text with too few shared shingles to
    reach the threshold gets a null anchor and empty ``columns``.

    Frequencies are corpus-wide. Each block of texts sends its shingle counts to the corresponding shards,
    which return totals only for repeated shingles. Shingles are keyed by 32 bits within a shard. A collision
    inflates their frequencies, which affects the column order but not the result.
    """
    blocked_texts, n_shards = assign_blocks(texts, block_bytes)
    blocks = group_round_robin(blocked_texts, "block", n_shards)

    def to_sharded_keys(hashes: np.ndarray) -> np.ndarray:
        return (
            (((hashes >> 32) * np.uint64(n_shards)) >> 32 << 32) | (hashes & 0xFFFFFFFF)
        ).view(np.int64)

    def count_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_sharded_keys(_shingle_sets(block["text"], n_words)[0]),
            return_counts=True,
        )
        shard_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        sizes = np.diff(shard_starts, append=len(keys))
        list_cols = {
            "keys": to_list_array(keys.astype(np.int32), sizes),
            "counts": to_list_array(counts.astype(np.int32), sizes),
        }
        shards = (keys[shard_starts] >> 32).astype(np.int32)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(shards)), "shard": shards}
            | list_cols
        )

    def build_block_rows(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        hashes, sizes = _shingle_sets(block["text"], n_words)
        keys, n_keys = flatten_list_array(shared_counts["keys"])
        shards = shared_counts["shard"].to_numpy().astype(np.int64)
        shared_keys = np.repeat(shards << 32, n_keys) | keys.to_numpy().view(np.uint32)
        key_indices = (
            pc.index_in(to_sharded_keys(hashes), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        shared_indices = np.flatnonzero(key_indices >= 0)
        n_shared = np.diff(np.searchsorted(shared_indices, sizes_to_offsets(sizes)))
        min_overlap = -(-percent * sizes // 100)
        is_candidate = (n_shared >= min_overlap) & (sizes > 0)

        shared_indices = shared_indices[np.repeat(is_candidate, n_shared)]
        n_columns = n_shared * is_candidate
        frequencies = flatten_list_array(shared_counts["counts"])[0].to_numpy()[
            key_indices[shared_indices]
        ]
        # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
        columns = hashes[shared_indices][
            np.argsort(
                sizes_to_parent_indices(n_columns) << 32 | frequencies, kind="stable"
            )
        ].view(np.int64)
        anchors = np.zeros(len(block), np.int64)
        for row, end in zip(
            np.flatnonzero(is_candidate), np.cumsum(n_columns[is_candidate])
        ):
            anchors[row] = columns[end - min_overlap[row] : end].min()
        result_cols = {
            "size": sizes,
            "anchor": pa.array(anchors, mask=~is_candidate),
            "columns": to_list_array(columns, n_columns),
        }
        typicality = np.bincount(
            sizes_to_parent_indices(n_columns), np.log(frequencies), len(block)
        ) / sizes.clip(min=1)
        return pa.table(
            {name: block[name] for name in DOCUMENT_KEY}
            | result_cols
            | {"typicality": typicality}
        )

    shared_counts = group_round_robin(
        blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA), "shard", n_shards
    ).applyInArrow(_filter_shared_shingles, _COUNTS_SCHEMA)
    return blocks.cogroup(
        group_round_robin(shared_counts, "block", n_shards)
    ).applyInArrow(build_block_rows, _ROW_SCHEMA)


def count_overlaps(columns: pa.ChunkedArray) -> np.ndarray:
    """Count the columns shared by each pair of rows by multiplying the block by its transpose.

    Sparse columns are handled by enumerating their few row pairs. The diagonal is undefined.
    """
    values, sizes = flatten_list_array(columns)
    n_rows = len(sizes)
    column_ids = values.dictionary_encode().indices.to_numpy()
    entries = np.sort(
        column_ids.astype(np.int64) << 32 | sizes_to_parent_indices(sizes)
    )
    column_ids = entries >> 32
    row_ids = entries & 0xFFFFFFFF
    is_sparse = np.bincount(column_ids)[column_ids] <= _SPARSE_ENTRIES

    product = np.zeros(n_rows * n_rows, np.int64)
    sparse_columns = column_ids[is_sparse]
    sparse_rows = row_ids[is_sparse]
    for offset in range(1, min(_SPARSE_ENTRIES, n_rows)):
        pair_starts = np.flatnonzero(
            sparse_columns[offset:] == sparse_columns[:-offset]
        )
        product += np.bincount(
            sparse_rows[pair_starts] * n_rows + sparse_rows[pair_starts + offset],
            minlength=len(product),
        )
    product = product.reshape(n_rows, n_rows)
    product = product + product.T

    row_ids = row_ids[~is_sparse]
    dense_columns = np.cumsum(np.diff(column_ids[~is_sparse], prepend=-1) > 0) - 1
    for first_column in range(0, dense_columns.max(initial=-1) + 1, _PANEL_COLUMNS):
        start, end = np.searchsorted(
            dense_columns, [first_column, first_column + _PANEL_COLUMNS]
        )
        panel = np.zeros(
            (n_rows, dense_columns[end - 1] - first_column + 1), np.float32
        )
        panel[row_ids[start:end], dense_columns[start:end] - first_column] = 1
        product += (panel @ panel.T).astype(np.int64)
    return product


def folded_rows(column_ids: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Feature-hash sparse rows, given as concatenated column ids, into a dense matrix with ``width`` columns.

    Collisions can only increase a dot product, so the product of two hashed rows is an upper bound on their overlap.
    """
    flat_indices = sizes_to_parent_indices(sizes) * width + column_ids % width
    return (
        np.bincount(flat_indices, minlength=len(sizes) * width)
        .astype(np.float32)
        .reshape(len(sizes), width)
    )


def _shingle_sets(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    all_hashes, all_sizes = [], []
    for chunk in chunks(texts):
        words = Words(chunk)
        word_hashes = words.hashes()
        hashes_by_start = np.append(
            shingle_hashes(word_hashes, n_words), np.zeros(n_words, np.uint64)
        )
        for row in np.flatnonzero((words.counts > 0) & (words.counts < n_words)):
            start, end = words.offsets[row : row + 2]
            hashes_by_start[start] = shingle_hashes(
                word_hashes[start:end], end - start
            )[0]
        sizes = np.where(words.counts > 0, (words.counts - n_words + 1).clip(min=1), 0)
        hashes = hashes_by_start[ragged_range(words.offsets[:-1], sizes)]
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[offsets[:-1][sizes > 0]] = True
        all_hashes.append(hashes[is_new])
        all_sizes.append(
            sizes - np.diff(np.searchsorted(np.flatnonzero(~is_new), offsets))
        )
    return np.concatenate(all_hashes), np.concatenate(all_sizes)


def _filter_shared_shingles(tallies: pa.Table) -> pa.Table:
    """Keep a shard's shingles that occur in more than one text, replacing per-block counts with totals."""
    keys, sizes = flatten_list_array(tallies["keys"])
    key_indices = keys.dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        key_indices, flatten_list_array(tallies["counts"])[0].to_numpy()
    )
    totals = totals.clip(max=np.iinfo(np.int32).max).astype(np.int32)[key_indices]
    shared_indices = np.flatnonzero(totals > 1)
    sizes = np.diff(np.searchsorted(shared_indices, sizes_to_offsets(sizes)))
    list_cols = {
        "keys": to_list_array(keys.take(shared_indices), sizes),
        "counts": to_list_array(totals[shared_indices], sizes),
    }
    return pa.table(
        {"block": tallies["block"], "shard": tallies["shard"]} | list_cols
    ).filter(sizes > 0)
