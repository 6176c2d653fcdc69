"""Shared helpers for document tables: add keys, partition into blocks, and join operator results back."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from resettle.operators.joins import anti_join, prefilter
from resettle.runtime import (
    materialize,
    materialize_with_counts,
    short_lived_scratch,
    task_count,
)

DOCUMENT_KEY = ["doc_id", "text_hash"]
BLOCK_BYTES = 8 << 20

# Per-row overhead in a task, excluding the text itself.
_ROW_BYTES = 64
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active contexts that need this setting, and its original value.
_FREEING: dict[SparkSession, tuple[int, str]] = {}
_FREEING_LOCK = threading.Lock()


def keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the document key, followed by the given columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` to ``docs`` on the document key. Non-key columns are added, replacing any of the same name."""
    temp_column = unique_column_name(docs, "finding")
    result = F.col(temp_column)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    result_columns = {
        name: result[name] for name in results.columns if name not in DOCUMENT_KEY
    }
    return (
        docs.join(results.select(F.struct("*").alias(temp_column)), join_condition, how)
        .withColumns(result_columns)
        .drop(temp_column)
    )


def join_results_deduplicated(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like an inner ``join_results``, but deduplicate ``docs`` by key. Expects at most one result per document.

    Duplicates are partially removed before the texts are shuffled, and the join reuses that shuffle.
    """
    unique_docs = _to_keyed_structs(docs).dropDuplicates(["key"])
    joined = unique_docs.join(
        results.select(_key(), F.struct("*").alias("finding")), "key"
    )
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    return joined.select(
        *passthrough_columns,
        *(F.col("finding")[name].alias(name) for name in result_columns),
    )


def find_removals(keep_flags: DataFrame) -> DataFrame:
    """Aggregate per-row ``kept`` flags by document key, returning only documents that are dropped or duplicated."""
    documents = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    return documents.filter("NOT kept OR n_rows > 1").drop("n_rows")


def apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply a materialized ``find_removals`` result: remove dropped documents and keep one row per duplicated one.

    The remaining texts are not shuffled, as long as ``anti_join`` can distinguish them from the removals.
    """
    keyed_docs = _to_keyed_structs(docs)
    duplicate_keys = removals.filter("kept").select(_key())
    retained = anti_join(keyed_docs, removals.select(_key()), "key")
    if not duplicate_keys.isEmpty():
        retained = retained.union(
            prefilter(keyed_docs, duplicate_keys, "key")
            .dropDuplicates(["key"])
            .join(duplicate_keys, "key")
        )
    return retained.select("row.*")


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return keyed(docs, F.struct("*").alias("row")).select(_key(), "row")


def _key() -> Column:
    # Avoid a struct join key: if field nullability differs between the sides, Spark casts it and shuffles again.
    return F.concat_ws("/", *DOCUMENT_KEY).alias("key")


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, evaluating the struct only once."""
    temp_column = unique_column_name(docs, "fields")
    return (
        docs.withColumn(temp_column, struct)
        .withColumns({name: F.col(temp_column)[name] for name in field_names})
        .drop(temp_column)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each keyed text to a ``block`` of about ``block_bytes``. Return the texts and the block count.

    Blocks are assigned by hashing the document key, which spreads a large source or duplicate group evenly.
    Above about a terabyte, block size grows with the square root of the corpus size, so that a task
    receiving one entry from every block still holds no more than one block's worth of data.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    key_sizes = texts.groupBy(*DOCUMENT_KEY).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = (
        n or 0 for n in key_sizes.selectExpr("sum(total)", "max(total - one)").first()
    )
    n_blocks = max(
        1,
        min(
            math.ceil(total_bytes / block_bytes), math.isqrt(total_bytes // _ROW_BYTES)
        ),
    )
    if max_duplicate_bytes <= block_bytes:
        return (
            texts.withColumn(
                "block", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_blocks))
            ),
            n_blocks,
        )
    # One row has enough duplicates to overflow its block. Spread them by row id, which is only stable once materialized.
    block_by_row_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)
    )
    return settle(texts.withColumn("block", block_by_row_id), "blocks"), n_blocks


def partition_groups_round_robin(
    rows: DataFrame, group_column: str, n_groups: int
) -> DataFrame:
    """Partition groups round-robin by zero-based id. Hash partitioning would give some tasks many and others none."""
    n_tasks = max(1, min(n_groups, task_count(rows.sparkSession)))
    return rows.withColumn(
        group_column, F.col(group_column).cast("int")
    ).repartitionById(n_tasks, group_column)


def group_round_robin(rows: DataFrame, group_column: str, n_groups: int) -> GroupedData:
    """Group the output of ``partition_groups_round_robin``. Using the result twice in one query reuses the shuffle."""
    return partition_groups_round_robin(rows, group_column, n_groups).groupBy(
        group_column
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table on shared storage and clean up the upstream shuffle files."""
    with freeing_shuffle_files(rows.sparkSession):
        return materialize(rows, label)


def materialize_and_count(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``settle``, but also count the rows that match a SQL condition."""
    with freeing_shuffle_files(rows.sparkSession):
        materialized, counts = materialize_with_counts(rows, label, n=condition)
    return materialized, counts["n"]


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove this context's scratch tables on exit. Yields a function to materialize results that must outlive it."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        yield lambda result: outer_context.run(settle, result, label)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write in this context instead of waiting for garbage collection.

    The setting is session-wide, so contexts are reference-counted across threads and the last to exit restores it.
    """
    with _FREEING_LOCK:
        ref_count, original_value = _FREEING.get(spark) or (
            0,
            spark.conf.get(_FREE_SHUFFLE_FILES),
        )
        _FREEING[spark] = ref_count + 1, original_value
        spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        with _FREEING_LOCK:
            if remaining_refs := _FREEING.pop(spark)[0] - 1:
                _FREEING[spark] = remaining_refs, original_value
            else:
                spark.conf.set(_FREE_SHUFFLE_FILES, original_value)
