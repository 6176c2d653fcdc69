"""Executor-side delivery: manages a task's connection to the application and sends batched requests."""

import random
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Record = dict[str, Any]
RequestBatch = list[tuple[str, Record]]
Receipt = tuple[str, int | None, str | None]

RECEIPT_SCHEMA = (
    "ticket string, file_size long, remote_id long, error string, was_found boolean"
)
_RECEIPT_ARROW_TYPE = pa.struct(
    {
        "ticket": "string",
        "file_size": "int64",
        "remote_id": "int64",
        "error": "string",
        "was_found": "bool",
    }
)


class ExistingId(int):
    """The id returned by ``create`` for a record that already exists in the application."""


class Client(Protocol):
    """A connection to the application.

    Write methods take a mapping of key to record and return the remote ids in the same order.
    ``refusal`` is the exception type they raise when the application rejects a request because of its
    payload. A method that writes records individually returns that exception in place of the id instead.
    Requests are retried on ``ConnectionError`` or ``TimeoutError``; any other error fails the task.
    A record may therefore be sent more than once, always with the same key, so ``create`` must be idempotent.
    """

    refusal: type[Exception]

    def create(
        self, model: str, records: Mapping[str, Record]
    ) -> Sequence[int | Exception]:
        """Create records in order. Return an :class:`ExistingId` for any record that already exists."""

    def update(
        self, model: str, records: Mapping[str, Record]
    ) -> Sequence[int | Exception]:
        """Update records, identified by the remote id in their ``id`` field."""

    def remove(
        self, model: str, records: Mapping[str, Record]
    ) -> Sequence[int | Exception]:
        """Delete records, identified by the remote id in their ``id`` field, if they still exist."""

    def models(self) -> Mapping[str, Collection[str]]:
        """Return the readable models and their fields. The ``key`` field holds the delivery key."""

    def id_span(
        self, model: str, ids: range | None = None, since: str | None = None
    ) -> range:
        """Return the min-to-max id range of a model's records, optionally filtered by id and modification time."""

    def read(
        self,
        model: str,
        fields: Sequence[str],
        ids: range,
        limit: int,
        since: str | None = None,
    ) -> list[Record]:
        """Return ``id`` and ``fields`` for up to ``limit`` matching records in id order, including archived ones."""

    def last_change(self, model: str) -> str | None:
        """Return the latest ``write_date``, in UTC, for a model that has this field."""

    def count(self, model: str) -> int:
        """Return the record count, including archived records, for a model that has ``write_date``."""

    def close(self) -> None:
        """Close the connection. Optional for clients that do not hold one."""


@dataclass(frozen=True)
class DeliveryConfig:
    """Connection, batching and retry settings for an application.

    Attributes:
        connect: Client factory, called in each task that has records to send.
        destination: The application's name, used to namespace its ids.
        connections: Maximum number of concurrent clients, across all of this process's deliveries to it.
        max_records: Maximum number of records per request.
        max_characters: Maximum total text length per request. An oversized record is sent on its own.
        chunk_records: Approximate number of records sent between receipt commits. This bounds how many
            must be resent after a job crashes.
        retries: Maximum number of times a task retries a request after a connection error or timeout.
        first_wait: Delay in seconds before the first retry. Doubles on each retry, up to ``longest_wait``.
    """

    connect: Callable[[], Client]
    destination: str = "an application"
    connections: int = 8
    max_records: int = 500
    max_characters: int = 16 << 20
    chunk_records: int = 50_000
    retries: int = 6
    first_wait: float = 1.0
    longest_wait: float = 60.0

    def __post_init__(self) -> None:
        if min(self.connections, self.max_records, self.chunk_records) < 1:
            raise ValueError(
                "connections, max_records and chunk_records must be at least 1"
            )

    def waits(self) -> Iterator[float]:
        """Yield exponential backoff delays in seconds, with jitter so that tasks do not all retry at once."""
        for n_failures in range(self.retries):
            yield min(
                self.first_wait * 2**n_failures, self.longest_wait
            ) * random.SystemRandom().uniform(0.5, 1)


class FailureMode(Enum):
    """How a rejected record affects the other records."""

    EACH_ALONE = auto()
    IN_ORDER = auto()
    ALL_OR_NONE = auto()


class Line:
    """Holds at most one open client, connecting lazily and reconnecting after a connection failure."""

    def __init__(self, delivery: DeliveryConfig):
        self._delivery, self._client = delivery, None

    def __enter__(self) -> "Line":
        return self

    def __exit__(self, *error: object) -> None:
        self._hang_up()

    def ask(self, request: Callable[[Client], Any]) -> Any:
        """Run a request and return its response, retrying with backoff on connection errors and timeouts."""
        delays = self._delivery.waits()
        while True:
            try:
                self._client = self._client or self._delivery.connect()
                return request(self._client)
            except (ConnectionError, TimeoutError):
                self._hang_up()
                if (delay := next(delays, None)) is None:
                    raise
                time.sleep(delay)

    def _hang_up(self) -> None:
        client, self._client = self._client, None
        if hasattr(client, "close"):
            client.close()


@dataclass(frozen=True)
class Sender:
    """Sends a task's rows (``key``, ``record``, ``ticket``, ``file_size``) and produces their receipts."""

    delivery: DeliveryConfig
    model: str
    method: str
    manner: FailureMode

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send records in input order and yield receipts. Records that are never attempted get no receipt."""
        pending = {}

        def iter_records() -> Iterator[tuple[str, Record, int]]:
            for batch in batches:
                keys, tickets, file_sizes = (
                    _to_pylist(batch[name]) for name in ("key", "ticket", "file_size")
                )
                pending.update(zip(keys, zip(tickets, file_sizes)))
                yield from zip(
                    keys, _records(batch["record"]), _text_lengths(batch["record"])
                )

        with Line(self.delivery) as connection:
            for request_batch in self._cut_into_calls(iter_records()):
                results = self._send_halving(connection, request_batch)
                receipts = [
                    (*pending.pop(key), id_, error, isinstance(id_, ExistingId))
                    for key, id_, error in results
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(receipts, _RECEIPT_ARROW_TYPE)
                )
                if self._must_stop(results):
                    break
        # Drain the iterator: Spark only reuses a Python worker that has consumed all of its input.
        deque(batches, maxlen=0)

    def _cut_into_calls(
        self, records: Iterable[tuple[str, Record, int]]
    ) -> Iterator[RequestBatch]:
        batch, n_chars = [], 0
        for key, record, size in records:
            if batch and (
                len(batch) == self.delivery.max_records
                or n_chars + size > self.delivery.max_characters
            ):
                yield batch
                batch, n_chars = [], 0
            batch.append((key, record))
            n_chars += size
        if batch:
            yield batch

    def _send_halving(self, connection: Line, batch: RequestBatch) -> list[Receipt]:
        """Send a batch, bisecting it on rejection to isolate the bad records unless the mode is ``ALL_OR_NONE``."""

        def send_batch(client: Client) -> Sequence[int | Exception] | Exception:
            try:
                return getattr(client, self.method)(self.model, dict(batch))
            except client.refusal as rejection:
                return rejection

        if isinstance(results := connection.ask(send_batch), Exception):
            if (mid := len(batch) // 2) and self.manner is not FailureMode.ALL_OR_NONE:
                receipts = self._send_halving(connection, batch[:mid])
                return (
                    receipts
                    if self._must_stop(receipts)
                    else receipts + self._send_halving(connection, batch[mid:])
                )
            results = [results] * len(batch)
        return [
            (
                (key, None, str(result) or "refused")
                if isinstance(result, Exception)
                else (key, result, None)
            )
            for (key, _), result in zip(batch, results, strict=True)
        ]

    def _must_stop(self, receipts: list[Receipt]) -> bool:
        return self.manner is not FailureMode.EACH_ALONE and any(
            error for *_, error in receipts
        )


def _records(structs: pa.StructArray) -> Iterator[Record]:
    names = [field.name for field in structs.type]
    return (dict(zip(names, row)) for row in zip(*map(_to_pylist, structs.flatten())))


def _text_lengths(structs: pa.StructArray) -> list[int]:
    """Return the total character count of each record's string fields."""
    lengths = (
        pc.utf8_length(column).fill_null(0).to_numpy()
        for column in structs.flatten()
        if _is_string_column(column)
    )
    return sum(lengths, np.zeros(len(structs), np.int64)).tolist()


def _to_pylist(column: pa.Array) -> list:
    """Equivalent to ``to_pylist``, but uses NumPy for common types to avoid creating an Arrow scalar per value."""
    if _is_string_column(column) or pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        # Restore nulls after the conversion, since they would coerce the integers to floats.
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()


def _is_string_column(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
