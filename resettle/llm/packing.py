"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence.

Only the histogram of piece lengths, with at most one entry per length, is collected to the driver. The
plan built from it (see ``bin_packing``) maps each piece's rank to a sequence and offset, which tasks then
look up. The corpus is therefore packed globally, and token ids move only once, to their sequence.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    ragged_range,
    iter_bounded_slices,
)
from resettle.llm.bin_packing import plan_bins
from resettle.llm.corpus import DOCUMENT_KEY, keyed, settle
from resettle.llm.token_ids import Encoder
from resettle.operators.numbering import number_rows

_PIECE_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)
_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack documents into training sequences with columns ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` is not padded. See ``tokenize_into_pieces`` for its encoding and for edge case handling.
    ``pieces`` lists ``(offset, doc_id, piece, start, length)`` in order and can be used to build attention masks.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_length, end_id).withColumn(
        "row", F.monotonically_increasing_id()
    )
    pieces = settle(pieces, "token-ids")
    assignments = assign_pieces_to_sequences(pieces.drop("ids"), max_length).select(
        "row", "sequence_id", "offset"
    )
    piece_metadata = F.struct("offset", "doc_id", "piece", "start", "length").alias(
        "piece"
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct(piece_metadata, "ids"))).alias(
        "held"
    )
    sequences = (
        pieces.join(assignments, "row")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
    )
    token_ids = F.aggregate(
        "held.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        token_ids.alias("ids"),
        F.col("held.piece").alias("pieces"),
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into the fewest pieces of at most ``max_length``.

    Only a document's first piece may be shorter than ``max_length``. Each row has the document key, the
    zero-based ``piece`` index, its ``start`` token offset, its ``length``, and its ``ids`` as little-endian
    unsigned 32-bit integers. The tokenizer adds no special tokens, but handles any in the text as usual.

    Null or empty text produces one piece containing only ``end_id``. Text is never truncated. Each row is a
    separate document, even with a null or duplicate id. Other columns are ignored. Empty input gives empty
    output. ``tokenizer_file`` is a ``.json`` file from the tokenizers library and is read only on the driver.
    """
    if max_length < 1:
        raise ValueError("length must be at least 1")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_bytes()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["file"]
            )
        for batch in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _BATCH_BYTES
            ):
                token_ids, sizes = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield _build_piece_batch(
                    batch[row_slice],
                    np.insert(token_ids, np.cumsum(sizes), end_id),
                    sizes + 1,
                    max_length,
                )

    return keyed(docs, "text").mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, max_length: int = 2048, n_groups: int = 256
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``. Sequences have no gaps and fit in ``max_length``.

    ``pieces`` must have the document key, ``piece`` and ``length``. Ties in length are broken by the other
    two, so the result is independent of row order and partitioning. Duplicate rows are assigned separately.
    Other columns are carried through a sort, so drop wide ones first. Existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input gives empty output. ``n_groups`` is passed to ``plan_bins``.
    """
    materialized_pieces = settle(pieces.select(F.struct("*").alias("piece")), "pieces")
    lengths = F.when(
        F.col("piece.length").between(1, max_length), F.col("piece.length")
    )
    plan = plan_bins(
        dict(materialized_pieces.groupBy(lengths).count().collect()),
        max_length,
        n_groups,
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_assignment(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    sort_keys = [
        -F.col("piece.length"),
        *(f"piece.{name}" for name in (*DOCUMENT_KEY, "piece")),
    ]
    assigned_pieces = number_rows(
        materialized_pieces, sort_keys, "rank", start=0
    ).select("piece", lookup_assignment("rank").alias("place"))
    passthrough_cols = (
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    )
    return assigned_pieces.select(
        *(F.col("piece")[name].alias(name) for name in passthrough_cols), "place.*"
    )


def _build_piece_batch(
    docs: pa.RecordBatch, token_ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_length)
    doc_indices = sizes_to_parent_indices(n_pieces)
    piece_indices = ragged_range(np.zeros_like(n_pieces), n_pieces)
    ends = sizes[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    lengths = np.minimum(ends, max_length)
    buffers = [
        None,
        pa.py_buffer((token_ids.itemsize * sizes_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    columns["ids"] = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return pa.record_batch(
        {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY} | columns
    )
