"""Deduplicate long substrings across the corpus using suffix arrays.

A corpus-wide suffix array would not fit in one task, so texts are split into segments keyed only by the
content of their windows (see ``segments``). Keys that occur once are dropped before any text is shuffled,
identical segments are capped at two copies, and each task builds a suffix array over the segments of a few
keys. Skewed keys with too many distinct segments are split into finer keys, down to single windows if needed.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import sizes_to_offsets, iter_bounded_slices
from resettle.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    group_round_robin,
    keyed,
    settle,
    materialize_and_count,
    unique_column_name,
    workspace,
)
from resettle.llm.segments import Segmenter
from resettle.llm.text import Words, byte_strings, chunks, null_to_empty, raw_bytes
from resettle.operators.joins import lookup_join, prefilter

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIGEST_EXPR = "unhex(sha2(content, 256)) AS digest"
_BATCH_BYTES = 4 << 20
_WORD_BYTES = 4

# Encodes texts as the byte strings to search.
_TextEncoder = Callable[[pa.Array], pa.Array]


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, task_segments: int = 2048
) -> DataFrame:
    """Return ``docs`` with ``removed_spans`` and ``kept_bytes``, the UTF-8 text with those spans removed.

    A byte is removed if it is covered by a ``length``-byte substring that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. Spans are maximal, sorted, half-open ``[start, end)`` ranges. They may split a
    multi-byte character, so the remaining text is returned as bytes.

    Null texts are treated as empty, and long texts are never truncated. Every row is a separate document,
    even if its id is null or reused, so duplicate rows count as repeats. Other columns pass through
    unless they share a name with an output column, and empty input produces empty output.

    Args:
        docs: The input documents.
        length: Minimum length of a repeat to remove, in bytes.
        task_segments: Approximate number of segments per suffix array. Does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "cut")
    doc_spans = _find_repeated_spans(
        keyed(docs, "text"), length, task_segments, lambda texts: texts
    )

    remove_spans_udf = F.arrow_udf(_remove_spans, f"spans {_SPANS_SCHEMA}, rest binary")
    no_repeats = F.isnull(spans_col)
    output_cols = {
        "removed_spans": F.col(result_col)["spans"],
        "kept_bytes": F.when(
            no_repeats, null_to_empty("text").cast("binary")
        ).otherwise(F.col(result_col)["rest"]),
    }
    joined = join_results(docs, doc_spans.withColumnRenamed("spans", spans_col))
    joined = joined.withColumn(
        result_col,
        remove_spans_udf(F.when(~no_repeats, F.col("text")), F.sort_array(spans_col)),
    )
    return joined.withColumns(output_cols).drop(spans_col, result_col)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 51, task_segments: int = 2048
) -> DataFrame:
    """Return the key of each document with at least ``min_words`` consecutive words that also occur elsewhere.

    A passage of short words can fall below the byte threshold for substring removal, and its copies may differ
    in whitespace and ASCII case. ``passages`` lists the maximal runs of repeated words as ``[start, end)``
    ranges, and ``n_passage_words`` counts those words. Words are split on ASCII whitespace and compared in the
    suffix arrays by 32-bit hash. Edge cases are handled as in ``remove_repeated_substrings``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_spans = _find_repeated_spans(
        keyed(docs, "text"), min_words * _WORD_BYTES, task_segments, _encode_word_hashes
    )
    span_sql = f"struct((s.start + {_WORD_BYTES - 1}) DIV {_WORD_BYTES} AS start, s.end DIV {_WORD_BYTES} AS end)"
    word_spans = F.expr(
        f"filter(transform(sort_array(spans), s -> {span_sql}), s -> s.end - s.start >= {min_words})"
    )
    merge_udf = F.arrow_udf(
        lambda spans: pa.array(_merge_spans(spans), _ARROW_SPANS_TYPE), _SPANS_SCHEMA
    )
    passages = doc_spans.filter(F.size(word_spans) > 0).select(
        *DOCUMENT_KEY, merge_udf(word_spans).alias("passages")
    )
    return passages.selectExpr(
        "*", "aggregate(passages, 0L, (n, s) -> n + s.end - s.start) AS n_passage_words"
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, task_segments: int, spell: _TextEncoder
) -> DataFrame:
    """Return the document key and unsorted, overlapping ``spans`` of each text whose encoding contains a repeat."""
    segmenter = Segmenter(length)
    with workspace(texts.sparkSession, "repeated-spans") as persist_result:
        segments = _find_candidate_segments(texts, segmenter, spell)
        matches = lookup_join(
            segments,
            _find_repeated_windows(segments, segmenter, segmenter.span, task_segments),
            "digest",
            "inner",
        )
        periodic_extension = (F.col("copies") - 1) * (F.col("size") - length + 1)
        return persist_result(
            _collect_spans(
                matches.withColumn("stretch", periodic_extension), DOCUMENT_KEY
            )
        )


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each string or binary text as a sequence of fixed-width word hashes."""
    data, offsets = raw_bytes(texts)
    unvalidated = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    tokenized = [Words(chunk) for chunk in chunks(unvalidated)]
    hashes = np.concatenate(
        [words.hashes().astype(f"<u{_WORD_BYTES}") for words in tokenized]
    )
    bounds = _WORD_BYTES * sizes_to_offsets(
        np.concatenate([words.counts for words in tokenized])
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(texts),
        [None, pa.py_buffer(bounds), pa.py_buffer(hashes)],
    )


def _find_candidate_segments(
    texts: DataFrame, segmenter: Segmenter, spell: _TextEncoder
) -> DataFrame:
    """Return the segments whose key occurs more than once, with their ``content`` and its ``digest``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _BATCH_BYTES
            ):
                rows, columns = segmenter.cut(spell(batch["text"][chunk]))
                yield pa.record_batch(
                    {name: batch[name][chunk].take(rows) for name in DOCUMENT_KEY}
                    | columns
                )

    schema = "doc_id long, text_hash long, key long, start long, size long, lead long, copies long"
    locations = settle(texts.mapInArrow(segment_batches, schema), "segment-places")
    duplicate_keys = (
        locations.groupBy("key")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = (
        lookup_join(locations, duplicate_keys, "key", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("key", "start", "size", "lead", "copies")).alias(
                "wanted"
            )
        )
    )
    candidates = settle(candidates, "wanted-segments")
    candidate_docs = join_results(
        prefilter(texts, candidates, "text_hash"), candidates.hint("merge"), "inner"
    )
    with_content = candidate_docs.mapInArrow(
        partial(_fetch_segment_content, spell), f"{schema}, content binary"
    )
    return settle(with_content.selectExpr("*", _DIGEST_EXPR), "segments")


def _fetch_segment_content(
    spell: _TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = raw_bytes(spell(batch["text"]))
        rows = batch["wanted"].value_parent_indices().to_numpy()
        locations = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts, sizes = (
            offsets[rows] + locations["start"].to_numpy(),
            locations["size"].to_numpy(),
        )
        for chunk in iter_bounded_slices(sizes, _BATCH_BYTES):
            contents = [
                data[pos : pos + n].tobytes()
                for pos, n in zip(starts[chunk].tolist(), sizes[chunk].tolist())
            ]
            columns = {name: batch[name].take(rows[chunk]) for name in DOCUMENT_KEY}
            columns |= {name: locations[name][chunk] for name in locations.schema.names}
            yield pa.record_batch(
                columns | {"content": pa.array(contents, pa.binary())}
            )


def _find_repeated_windows(
    segments: DataFrame, segmenter: Segmenter, span: int, task_segments: int
) -> DataFrame:
    """Return ``(digest, spans)`` for segments with a repeated window. Each segment has at most ``span`` windows."""
    merged = segments.groupBy("key", "lead", "size", "content").agg(
        F.sum("copies").alias("copies")
    )
    distinct, n_distinct = materialize_and_count(
        merged.selectExpr("*", _DIGEST_EXPR), "distinct-segments"
    )
    skew_query = (
        distinct.groupBy("key")
        .count()
        .filter(F.col("count") > task_segments)
        .select("key")
    )
    skewed_keys, n_skewed = materialize_and_count(skew_query, "crowded-keys")
    skewed_results = []
    if n_skewed and span > 1:
        sub_span = span // segmenter.width
        pieces = settle(
            _split_segments(
                lookup_join(distinct, skewed_keys, "key", "left_semi"),
                segmenter.length,
                sub_span,
            ),
            "pieces",
        )
        matches = lookup_join(
            pieces,
            _find_repeated_windows(pieces, segmenter, sub_span, task_segments),
            "digest",
            "inner",
        )
        skewed_results = [
            _collect_spans(
                matches.selectExpr("whole AS digest", "start", "spans", "0 AS stretch"),
                ["digest"],
            )
        ]
        distinct = lookup_join(distinct, skewed_keys, "key", "left_anti")

    n_buckets = max(1, math.ceil(n_distinct / task_segments))
    buckets = group_round_robin(
        distinct.withColumn("array", F.pmod(F.xxhash64("key"), F.lit(n_buckets))),
        "array",
        n_buckets,
    )
    repeats = buckets.applyInArrow(
        lambda table: segmenter.search(table), f"digest binary, spans {_SPANS_SCHEMA}"
    )
    return reduce(DataFrame.unionByName, skewed_results, settle(repeats, "repeats"))


def _split_segments(segments: DataFrame, length: int, span: int) -> DataFrame:
    """Split segments into pieces of at most ``span`` windows, bucketed by the anchor's offset in each window.

    A piece's key is the hash of the bytes covered by every window in that offset range. Like the original key,
    it depends only on the window's content, but it covers much more of the window than the anchor does.
    """
    steps = f"sequence((lead - size + {length}) DIV {span}, lead DIV {span})"
    cores = segments.withColumn("step", F.explode(F.expr(steps))).withColumn(
        "core", F.expr(f"lead - step * {span}")
    )
    pieces = cores.selectExpr(
        "*",
        f"greatest(core - {span - 1}, 0) AS start",
        f"least(core + {length}, size) AS end",
    )
    return pieces.selectExpr(
        "digest AS whole",
        f"xxhash64(substring(content, core + 1, {length - span + 1})) AS key",
        "start",
        "end - start AS size",
        "lead - start AS lead",
        "copies",
        "substring(content, start + 1, end - start) AS content",
    ).selectExpr("*", _DIGEST_EXPR)


def _collect_spans(matches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect ``spans`` by ``group_cols``, shifting each by its row's ``start`` and extending it by ``stretch``."""
    shifted_spans = "transform(spans, span -> struct(span.start + start AS start, span.end + start + stretch AS end))"
    return matches.groupBy(*group_cols).agg(
        F.flatten(F.collect_set(F.expr(shifted_spans))).alias("spans")
    )


def _merge_spans(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge each row's overlapping or adjacent spans. The spans must already be sorted."""
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    rows = []
    for row_start, row_end in zip(offsets, offsets[1:]):
        bounds: list[int] = []
        for start, end in zip(starts[row_start:row_end], ends[row_start:row_end]):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += start, end
        rows.append(list(zip(bounds[::2], bounds[1::2])))
    return rows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's merged spans and the bytes that remain after removing them."""
    results = []
    for text, merged_spans in zip(byte_strings(texts), _merge_spans(spans)):
        bounds = [0, *(bound for span in merged_spans for bound in span), len(text)]
        results.append(
            (
                merged_spans,
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                ),
            )
        )
    return pa.array(
        results, pa.struct({"spans": _ARROW_SPANS_TYPE, "rest": pa.binary()})
    )
