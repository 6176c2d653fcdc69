"""Send records to an external application in chunks, with a durable receipt for each record.

Records without a receipt are encoded at full cluster parallelism and staged in chunks. A few tasks then
send one chunk at a time, and its receipts are committed to a log before the next chunk starts. A failed
task therefore resends only its partition of one chunk, and a failed job resends at most that chunk.
"""

import logging
import math
import sys
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import MigrationError
from resettle.folders import Folder
from resettle.functions.conversions import to_json_text
from resettle.operators.rules import (
    NOT_TRIED,
    accepted,
    apply_reject_rules,
    filter_rejected,
    ensure_reason_column,
)
from resettle.runtime import materialize, scratch_path, short_lived_scratch
from resettle.store import PARQUET_OPTIONS, Step, TableStore
from resettle.targets.sender import RECEIPT_SCHEMA, DeliveryConfig, FailureMode, Sender

log = logging.getLogger(__name__)

_LOG_SCHEMA = f"{RECEIPT_SCHEMA}, reason string, attempt string"

# Keys are hex digests and files are base64, neither of which Parquet's default codec compresses.
_CODEC = "zstd"

# Inputs up to this size are chunked with a shuffle to avoid writing many small files.
_SMALL_RECORD_COUNT = 10_000

_DELIVERY_LOCKS: dict[str, threading.Lock] = {}


@contextmanager
def connection_budget(spark: SparkSession, delivery: DeliveryConfig) -> Iterator[None]:
    """Acquire exclusive use of a destination's connections, blocking other threads."""
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise MigrationError(
            "turn spark.speculation off: second copies of tasks would call the application too"
        )
    with _DELIVERY_LOCKS.setdefault(delivery.destination, threading.Lock()):
        yield


def deliver(
    step: Step,
    rows: DataFrame,
    model: str,
    method: Literal["create", "update"],
    fields: Sequence[str],
    delivery: DeliveryConfig,
    manner: FailureMode = FailureMode.EACH_ALONE,
    add_payload: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Send ``fields`` of each row under its unique ``key``; store and return the rows with ``remote_id`` or ``error``.

    Results are written to ``receipts/<step>``. Until the step commits, progress is logged in ``sending/<step>``,
    and a retry with the same step name sends only undelivered records. Rows that have a ``reason`` pass
    through unsent, and rows skipped after a rejection get the reason ``not_tried``.

    Args:
        manner: The failure mode. ``EACH_ALONE`` delivers all valid records. ``IN_ORDER`` creates them
            sequentially by ``position`` and stops at the first rejection. ``ALL_OR_NONE`` creates up to one
            chunk of records in a single request. Larger inputs are rolled back on rejection, deleting only
            records whose receipt shows that this delivery created them.
        add_payload: Adds file content or other large fields to the pending rows only.
            It may also set a ``reason`` or a ``file_size``.
    """
    store, spark = step.store, step.store.spark
    store.check_destination(delivery.destination)
    attempt = _DeliveryAttempt(
        store, f"sending/{step.name}", Sender(delivery, model, method, manner)
    )
    attempt.finish_taking_back()

    # Deduplicate creates by key, but updates by content, since different values make a distinct update.
    dedup_key = (
        F.col("key") if method == "create" else F.sha2(to_json_text(F.struct("*")), 256)
    )
    rows = ensure_reason_column(rows)
    staged_df = (
        spark.read.schema(rows.schema)
        .parquet(_write_to_scratch(rows, "to-deliver"))
        .withColumn("ticket", dedup_key)
    )
    with short_lived_scratch(spark):
        attempt.send(
            accepted(staged_df).join(attempt.receipts(), "ticket", "left_anti"),
            fields,
            add_payload,
        )

    receipts_df = (
        attempt.receipts().drop("was_found").withColumnRenamed("reason", "_held_back")
    )
    joined_df = staged_df.join(receipts_df, "ticket", "left").withColumn(
        "reason", F.coalesce("reason", "_held_back")
    )
    result_df = apply_reject_rules(joined_df, {NOT_TRIED: "attempt IS NULL"}).drop(
        "ticket", "attempt", "_held_back"
    )
    step.retire(attempt.log)
    return step.replace(f"receipts/{step.name}", result_df, compression=_CODEC)


class _DeliveryAttempt:
    """A single delivery attempt, backed by a receipt log shared with earlier attempts."""

    def __init__(self, store: TableStore, log_table: str, sender: Sender):
        self.log = log_table
        self._recall = f"{log_table}.recalled"
        self._store = store
        self._sender = sender
        self._delivery = sender.delivery
        self._attempt = uuid.uuid4().hex

    def receipts(self) -> DataFrame:
        """Return at most one receipt per ``ticket``, excluding earlier attempts' failures so they are retried."""
        return self._standing(self._store.read(self.log, _LOG_SCHEMA))

    def send(
        self, pending_df: DataFrame, fields: Sequence[str], add_payload: Callable | None
    ) -> None:
        """Send the rows and log their receipts."""
        if not (n_pending := pending_df.count()):
            return
        sender = self._sender
        failure_mode = self._sender.manner
        n_tasks = self._delivery.connections
        if failure_mode is FailureMode.IN_ORDER:
            n_tasks = 1
        elif (
            failure_mode is FailureMode.ALL_OR_NONE
            and n_pending <= self._delivery.chunk_records
        ):
            single_batch_config = replace(
                self._delivery, max_records=n_pending, max_characters=sys.maxsize
            )
            sender = replace(sender, delivery=single_batch_config)
            n_tasks = 1

        enriched_df = add_payload(pending_df) if add_payload else pending_df
        # Avoid storing ``ticket`` or ``position`` when it would only duplicate ``key``.
        is_key_alias = {
            "ticket": sender.method == "create",
            "position": failure_mode is not FailureMode.IN_ORDER,
        }
        outgoing_df = enriched_df.select(
            "key",
            "reason",
            *(name for name in is_key_alias if not is_key_alias[name]),
            F.expr(
                f"bigint({'file_size' if 'file_size' in enriched_df.columns else 'NULL'}) AS file_size"
            ),
            F.when(F.isnull("reason"), F.struct(*fields)).alias("record"),
        )
        for staged_df in self._chunks(outgoing_df, n_pending, n_tasks):
            chunk = staged_df.selectExpr(
                "*", *(f"key AS {name}" for name in is_key_alias if is_key_alias[name])
            )
            rejected_df = filter_rejected(chunk).select("ticket", "reason")
            receipts_df = _answers(accepted(chunk), sender, n_tasks).unionByName(
                rejected_df, allowMissingColumns=True
            )
            with self._step() as step:
                logged_df = step.append(
                    self.log, receipts_df.withColumn("attempt", F.lit(self._attempt))
                )
            if (
                failure_mode is not FailureMode.EACH_ALONE
                and not logged_df.filter("error IS NOT NULL").isEmpty()
            ):
                if failure_mode is FailureMode.ALL_OR_NONE:
                    self._take_back()
                return

    def finish_taking_back(self) -> None:
        """Delete the records queued for rollback, including any left by a failed attempt."""
        if self._recall not in self._store.tables():
            return
        delete_sender = replace(
            self._sender, method="remove", manner=FailureMode.EACH_ALONE
        )
        rollback_df = self._store.read(self._recall)
        ids_df = rollback_df.selectExpr(
            "*",
            "ticket AS key",
            "remote_id AS position",
            "struct(remote_id AS id) AS record",
        )
        for chunk in self._chunks(ids_df, ids_df.count(), self._delivery.connections):
            with connection_budget(self._store.spark, self._delivery):
                receipts_df = materialize(
                    _answers(chunk, delete_sender, self._delivery.connections),
                    "removals",
                )
            if failure := receipts_df.filter("error IS NOT NULL").first():
                raise MigrationError(
                    f"cannot remove {delete_sender.model} {failure.remote_id} again: {failure.error}"
                )
        with self._step() as step:
            step.retire(self._recall)

    def _take_back(self) -> None:
        # Invalidate receipts before deleting their records, so a retry never treats a deleted record as delivered.
        with self._step() as step:
            step.append(
                self._recall,
                self.receipts().filter("remote_id IS NOT NULL AND NOT was_found"),
            )
            step.replace(
                self.log, self.receipts().filter("remote_id IS NULL OR was_found")
            )
        self.finish_taking_back()

    def _chunks(
        self, rows: DataFrame, n_rows: int, n_tasks: int
    ) -> Iterator[DataFrame]:
        """Stage the rows once, in roughly one file per chunk and sender task, and yield each chunk."""
        size = self._delivery.chunk_records
        if n_rows <= size:
            chunks = _shuffle_into_chunks(rows, F.lit(0), n_tasks)
        elif self._sender.manner is FailureMode.IN_ORDER:
            chunks = _shuffle_into_chunks(rows, F.expr(f"position DIV {size}"), n_tasks)
        elif n_rows <= _SMALL_RECORD_COUNT:
            chunks = _shuffle_into_chunks(
                rows,
                F.pmod(F.xxhash64("key"), F.lit(math.ceil(n_rows / size))),
                n_tasks,
            )
        else:
            chunks = _chunk_without_shuffle(rows, size, n_tasks)
        for chunk_number, paths in enumerate(chunks, 1):
            log.info("%s: chunk %d of %d", self.log, chunk_number, len(chunks))
            yield self._store.spark.read.schema(rows.schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _standing(self, logged_df: DataFrame) -> DataFrame:
        return logged_df.filter(
            F.isnotnull("remote_id") | (F.col("attempt") == self._attempt)
        )

    @contextmanager
    def _step(self) -> Iterator[Step]:
        with connection_budget(self._store.spark, self._delivery), self._store.step(
            self.log
        ) as step:
            step.facts["destination"] = self._delivery.destination
            yield step


def _shuffle_into_chunks(
    rows: DataFrame, chunk: Column, n_tasks: int
) -> list[list[str]]:
    """Shuffle the rows into numbered chunks and return each chunk's paths, in order."""
    partition_cols = {"chunk": chunk, "share": F.pmod(F.hash("key"), F.lit(n_tasks))}
    outbox = _write_to_scratch(
        rows.withColumns(partition_cols).repartition(*partition_cols),
        "outbox",
        partitionBy=list(partition_cols),
    )
    chunk_dirs = (
        name
        for name in Folder(rows.sparkSession, outbox).names()
        if name.startswith("chunk=")
    )
    return [
        [f"{outbox}/{name}"]
        for name in sorted(
            chunk_dirs, key=lambda name: int(name.removeprefix("chunk="))
        )
    ]


def _chunk_without_shuffle(rows: DataFrame, size: int, n_tasks: int) -> list[list[str]]:
    """Stage the rows without a shuffle and return the file paths, grouped into chunks of at most ``size`` rows."""
    outbox = _write_to_scratch(
        rows, "outbox", maxRecordsPerFile=max(size // n_tasks, 1)
    )
    files_df = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(outbox)
        .select("_metadata.file_name")
    )
    chunks, remaining_capacity = [], 0
    for name, n_rows in sorted(files_df.groupBy("file_name").count().collect()):
        if n_rows > remaining_capacity:
            chunks.append([])
            remaining_capacity = size
        chunks[-1].append(f"{outbox}/{name}")
        remaining_capacity -= n_rows
    return chunks


def _write_to_scratch(rows: DataFrame, label: str, **options: Any) -> str:
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**PARQUET_OPTIONS).save(
        path, "parquet", compression=_CODEC, **options
    )
    return path


def _answers(chunk: DataFrame, sender: Sender, n_tasks: int) -> DataFrame:
    """Return a lazy DataFrame of receipts that sends the chunk every time it is evaluated.

    The sort forces each task to fetch all its rows before opening a connection.
    """
    return (
        chunk.coalesce(n_tasks)
        .sortWithinPartitions("position")
        .mapInArrow(sender.send, RECEIPT_SCHEMA)
    )
