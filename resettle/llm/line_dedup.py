"""Deduplicate lines across documents, such as menus, footers and licence notices.

The first pass adds each line's hash to a once-seen and a twice-seen Bloom filter. The filters grow with
the corpus, so they are sharded, and each shard is built by one task from eight bytes per line. The second
pass shuffles only the lines that match the twice-seen filter, compares them exactly and finds the first
document containing each. False positives therefore cost time but never affect the result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import to_list_array, flatten_list_array, sizes_to_offsets
from resettle.llm.bloom import DuplicateBloomFilter, locate_bits
from resettle.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    keyed,
    settle,
    materialize_and_count,
    unique_column_name,
    workspace,
)
from resettle.llm.text import byte_strings, chunks, null_to_empty
from resettle.operators.joins import lookup_join

# The two filters of a full shard take 128 MB.
_HASHES_PER_SHARD = 32_000_000
_CANDIDATE_SCHEMA = "doc_id long, text_hash long, key binary, lines array<int>"


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 10, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on line feeds and compared by a normalized key: the line with surrounding ASCII whitespace
    stripped and A-Z lowercased. A key found in multiple documents is kept only in the document with the
    smallest id, which retains every occurrence.

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated. Rows that
    share an id count as one document, so duplicate rows do not remove lines from each other. Rows with a null
    id are excluded from deduplication. Other columns pass through unless their names collide with an output
    column, and empty input produces empty output.

    Args:
        docs: The input documents.
        min_length: Minimum key length in code points. Lines with shorter keys are never removed.
        broadcast_bytes: Maximum size at which the twice-seen filter is broadcast. Above it, the line
            hashes are joined to the filter instead.
    """
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    with workspace(docs.sparkSession, "dropped-lines") as persist_result:
        duplicates = _find_duplicate_lines(
            keyed(docs, "text").filter("doc_id IS NOT NULL"),
            min_length,
            broadcast_bytes,
        )
        removals = persist_result(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                F.flatten(F.collect_set("lines")).alias(dropped_col)
            )
        )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    result_cols = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    annotated = join_results(docs, removals).withColumn(
        lines_col, F.split(null_to_empty("text"), "\n")
    )
    return annotated.withColumns(result_cols).drop(dropped_col, lines_col)


def _find_duplicate_lines(
    texts: DataFrame, min_length: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document's ``lines`` whose key also occurs in a document with a smaller id."""
    twice_seen, shard_sizes = _build_duplicate_filter(texts, min_length)
    probe = (
        _probe_by_broadcast
        if 8 * shard_sizes.sum() <= broadcast_bytes
        else _probe_by_join
    )
    candidates = settle(
        probe(texts, twice_seen, shard_sizes, min_length), "suspected-lines"
    )
    id_ranges = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return lookup_join(
        candidates, id_ranges.filter("first_id < last_id"), "key", "inner"
    ).filter("doc_id > first_id")


def _line_keys(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each document's distinct keys of at least ``min_length`` with their line numbers, plus the key hashes."""
    for batch in batches:
        row_offset = 0
        for chunk in chunks(batch["text"]):
            line_numbers = defaultdict(list)
            for row, text in enumerate(byte_strings(chunk), row_offset):
                for line_number, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if (
                        len(key) >= 4 * min_length
                        or len(key.decode(errors="replace")) >= min_length
                    ):
                        line_numbers[row, key].append(line_number)
            row_offset += len(chunk)
            if line_numbers:
                rows, keys = zip(*line_numbers)
                lines = batch.select(DOCUMENT_KEY).take(pa.array(rows, pa.int32()))
                lines = lines.append_column("key", pa.array(keys, pa.binary()))
                lines = lines.append_column(
                    "lines", pa.array(list(line_numbers.values()), pa.list_(pa.int32()))
                )
                yield lines, np.fromiter(
                    map(xxhash.xxh3_64_intdigest, keys), np.uint64
                ).view(np.int64)


def _build_duplicate_filter(
    texts: DataFrame, min_length: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the twice-seen Bloom filter as ``(shard, blocks)`` rows, along with the block count of each shard."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hash_chunks := [hashes for _, hashes in _line_keys([batch], min_length)]:
                unique_hashes, counts = np.unique(
                    np.concatenate(hash_chunks), return_counts=True
                )
                yield pa.record_batch(
                    {"hash": np.repeat(unique_hashes, counts.clip(max=2))}
                )

    hashes, n_hashes = materialize_and_count(
        texts.mapInArrow(hash_lines, "hash long"), "line-hashes"
    )
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_hashes / _HASHES_PER_SHARD),
    )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = DuplicateBloomFilter(n_hashes // n_shards)
        for batch in batches:
            bloom_filter.add(batch["hash"].to_numpy())
        blocks = bloom_filter.twice_seen()
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "blocks": to_list_array(blocks, [len(blocks)]),
            }
        )

    shards = hashes.withColumn("shard", F.pmod("hash", F.lit(n_shards))).groupBy(
        "shard"
    )
    twice_seen = settle(
        shards.applyInArrow(build_shard, "shard long, blocks array<long>"), "twice-seen"
    )
    shard_sizes = np.zeros(n_shards, np.int64)
    for shard, size in twice_seen.select("shard", F.size("blocks")).collect():
        shard_sizes[shard] = size
    return twice_seen, shard_sizes


def _probe_by_broadcast(
    texts: DataFrame, twice: DataFrame, sizes: np.ndarray, min_length: int
) -> DataFrame:
    """Return candidate duplicate lines by probing a Bloom filter that is small enough to broadcast."""
    filter_blocks, _ = flatten_list_array(twice.toArrow().sort_by("shard")["blocks"])
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        filter_blocks.to_numpy()
    )
    shard_offsets = sizes_to_offsets(sizes)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines, hashes in _line_keys(batches, min_length):
            shards = hashes % len(sizes)
            blocks, masks = locate_bits(hashes, sizes[shards])
            yield lines.filter(
                broadcast_filter.value[shard_offsets[shards] + blocks] & masks == masks
            )

    return texts.mapInArrow(filter_candidates, _CANDIDATE_SCHEMA)


def _probe_by_join(
    texts: DataFrame, twice: DataFrame, sizes: np.ndarray, min_length: int
) -> DataFrame:
    """Return candidate duplicate lines by joining to a Bloom filter of any size. Text is fetched only for matches."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, hashes in _line_keys(batches, min_length):
            shards = hashes % len(sizes)
            blocks, masks = locate_bits(hashes, sizes[shards])
            line_cols = {name: lines[name] for name in (*DOCUMENT_KEY, "lines")}
            yield pa.record_batch(
                line_cols
                | {"shard": shards, "block": blocks.astype(np.int32), "mask": masks}
            )

    schema = "doc_id long, text_hash long, lines array<int>, shard long, block int, mask long"
    probes = settle(texts.mapInArrow(build_probes, schema), "line-probes")
    blocks = twice.selectExpr("shard", "posexplode(blocks) AS (block, bits)").filter(
        "bits <> 0"
    )
    matches = lookup_join(probes, blocks, ["shard", "block"], "inner").filter(
        "bits & mask = mask"
    )
    candidates = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("lines").alias("wanted")
    )
    return texts.join(candidates, DOCUMENT_KEY).mapInArrow(
        partial(map, _fetch_keys), _CANDIDATE_SCHEMA
    )


def _fetch_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = []
    for text, candidates in zip(
        byte_strings(batch["text"]), batch["wanted"].to_pylist()
    ):
        lines = text.lower().split(b"\n")
        keys += [lines[line_numbers[0]].strip() for line_numbers in candidates]
    doc_keys = batch.select(DOCUMENT_KEY).take(batch["wanted"].value_parent_indices())
    return doc_keys.append_column("key", pa.array(keys, pa.binary())).append_column(
        "lines", batch["wanted"].flatten()
    )
