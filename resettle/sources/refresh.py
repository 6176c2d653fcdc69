"""Incrementally sync a snapshot of the legacy database by comparing key range checksums.

The database hashes each row, and the snapshot stores that hash with the row. A range's checksum is its
row count and the sum of its row hashes, so both sides can compute it for any range. Starting from the
whole table, mismatched ranges are recursively split into slices until they are small enough to refetch.
Because the snapshot's checksums are computed from the rows as extracted, this also detects changes made
while the snapshot was being taken.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.errors import MigrationError
from resettle.sources.database import ROW_HASH, DatabaseSource, RemoteTable, snapshot
from resettle.sources.schemas import DATABASE_TABLES
from resettle.sources.tables import Source
from resettle.store import TableStore

log = logging.getLogger(__name__)

# Number of slices to split a range into, and the maximum number of ranges per SQL query.
_FAN_OUT = 128
_MAX_RANGES_PER_QUERY = 64


class _KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high``. Represents the null key if both are None."""

    low: int | None
    high: int | None

    @property
    def width(self) -> int:
        return self.high - self.low + 1


_NULL_KEY_RANGE = _KeyRange(None, None)


def refresh(
    source: DatabaseSource,
    store: TableStore,
    tables: Iterable[str] = DATABASE_TABLES,
    leaf_rows: int = 1000,
    max_sweeps: int = 3,
) -> Source:
    """Refresh the snapshot in ``store``, creating it first if needed, and return it as a source.

    Tables are compared sequentially, so the comparison repeats until a full pass finds no differences, at
    which point the snapshot is point-in-time consistent. The ``refresh`` step records whether it converged
    as ``settled``, and the number of rows fetched per table as ``n_fetched``.

    Args:
        source: The source database. It must have ``row_hash`` configured.
        store: The table store that holds the snapshot.
        tables: The tables to sync.
        leaf_rows: Ranges with at most this many rows are fetched instead of split further.
        max_sweeps: Maximum number of passes if the database keeps changing.
    """
    if source.database.row_hash is None:
        raise MigrationError(
            "to refresh a copy, say how the database hashes a row, as row_hash"
        )
    n_fetched = dict.fromkeys(tables, 0)
    snapshot_source = snapshot(source, store, n_fetched)
    comparisons = [
        _TableComparison(
            store, RemoteTable(store.spark, source.database, name), leaf_rows
        )
        for name in n_fetched
    ]
    converged = False
    for _ in range(max_sweeps):
        converged = True
        for table, comparison in zip(n_fetched, comparisons):
            for ranges in comparison.differences():
                n_fetched[table] += comparison.fetch(ranges)
                converged = False
        if converged:
            break
    else:
        log.warning(
            "the database was still changing after %d sweeps, so the copy may mix moments",
            max_sweeps,
        )
    store.note("refresh", settled=converged, n_fetched=n_fetched)
    return snapshot_source


class _TableComparison:
    """Compares a database table with its snapshot and refetches mismatched key ranges."""

    def __init__(self, store: TableStore, remote: RemoteTable, leaf_rows: int):
        self._store = store
        self._remote = remote
        self._leaf_rows = leaf_rows
        if ROW_HASH not in self._copy().columns:
            with store.step(f"snapshot/{remote.name}") as step:
                step.replace(remote.name, remote.scan(hashed=True))
        self._key = self._copy().columns[0]

    def differences(self) -> Iterator[list[_KeyRange]]:
        """Yield batches of mismatched leaf ranges. Narrow ranges are processed first to keep the queue short."""
        local_bounds = self._copy().agg(F.min(self._key), F.max(self._key)).first()
        bounds = [
            bound
            for bound in (*self._remote.bounds()[:2], *local_bounds)
            if bound is not None
        ] or [0]
        batch, pending = [_KeyRange(min(bounds), max(bounds)), _NULL_KEY_RANGE], []
        while batch:
            leaves, ranges_to_split = self._compare(batch)
            for start in range(0, len(leaves), _MAX_RANGES_PER_QUERY):
                yield leaves[start : start + _MAX_RANGES_PER_QUERY]
            # Batch ranges of similar width so that a single query can split them.
            pending = sorted([*pending, *ranges_to_split], key=lambda r: r.width)
            batch = [
                r
                for r in pending[:_MAX_RANGES_PER_QUERY]
                if r.width <= 4 * pending[0].width
            ]
            pending = pending[len(batch) :]

    def fetch(self, ranges: Sequence[_KeyRange]) -> int:
        """Replace the snapshot's rows in ``ranges`` with those from the database and return the number fetched."""
        predicates = [
            _build_range_predicate(self._remote.key, group)
            for group in self._per_connection(ranges)
        ]
        stale_keys = (
            self._copy()
            .filter(_build_range_predicate(self._key, ranges))
            .select(self._key)
            .distinct()
        )
        with self._store.step(f"refresh/{self._remote.name}") as step:
            step.delete(self._remote.name, stale_keys)
            return step.append(
                self._remote.name, self._remote.scan(predicates, hashed=True)
            ).count()

    def _compare(
        self, ranges: Sequence[_KeyRange]
    ) -> tuple[list[_KeyRange], list[_KeyRange]]:
        """Return the mismatched slices to fetch, with adjacent ones merged, and those to split further."""
        width = (
            max(r.width for r in ranges if r != _NULL_KEY_RANGE) - 1
        ) // _FAN_OUT + 1
        remote = self._remote_checksums(ranges, width)
        local = self._own_checksums(ranges, width)
        leaves = []
        ranges_to_split = []
        prev_is_leaf = False
        for start in sorted((remote.keys() | local.keys()) - {None}):
            checksums = [side[start] for side in (remote, local) if start in side]
            key_range = _KeyRange(
                min(row.low for row in checksums), max(row.high for row in checksums)
            )
            is_mismatch = remote.get(start) != local.get(start)
            is_leaf = is_mismatch and (
                len(checksums) == 1
                or key_range.width == 1
                or remote[start].n <= self._leaf_rows
            )
            if (
                is_leaf
                and prev_is_leaf
                and _are_contiguous(leaves[-1], key_range, ranges)
            ):
                leaves[-1] = _KeyRange(leaves[-1].low, key_range.high)
            elif is_leaf:
                leaves.append(key_range)
            elif is_mismatch:
                ranges_to_split.append(key_range)
            prev_is_leaf = is_leaf
        return (
            leaves + [_NULL_KEY_RANGE] * (remote.get(None) != local.get(None)),
            ranges_to_split,
        )

    def _remote_checksums(self, ranges: Sequence[_KeyRange], width: int) -> dict:
        remote, key = self._remote, self._remote.key
        agg_sql = "MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n, CAST(SUM(CAST(h AS DECIMAL(31))) AS DECIMAL(31)) AS total"
        slice_sql = f"SELECT {key} AS k, {key} - MOD({key}, {width}) AS s, {remote.row_hash} AS h FROM {remote.name}"
        queries = (
            f"(SELECT s, {agg_sql} FROM ({slice_sql} WHERE {_build_range_predicate(key, group)}) sliced GROUP BY s) checksums"
            for group in self._per_connection(ranges)
        )
        return _aggregate_by_slice(reduce(DataFrame.union, map(remote.query, queries)))

    def _own_checksums(self, ranges: Sequence[_KeyRange], width: int) -> dict:
        key = self._key
        rows = self._copy().filter(_build_range_predicate(self._key, ranges))
        return _aggregate_by_slice(
            rows.selectExpr(
                f"{key} - {key} % {width}",
                key,
                key,
                "1",
                f"CAST({ROW_HASH} AS decimal(31))",
            )
        )

    def _per_connection(self, ranges: Sequence[_KeyRange]) -> list[Sequence[_KeyRange]]:
        n_groups = min(self._remote.database.connections, len(ranges))
        return [ranges[i::n_groups] for i in range(n_groups)]

    def _copy(self) -> DataFrame:
        return self._store.read(self._remote.name)


def _aggregate_by_slice(partial_aggregates: DataFrame) -> dict:
    """Aggregate ``(slice start, min key, max key, row count, hash sum)`` rows into a dict keyed by slice start."""
    agg_exprs = (
        "min(low) AS low",
        "max(high) AS high",
        "sum(n) AS n",
        "sum(total) AS total",
    )
    slices = (
        partial_aggregates.toDF("start", "low", "high", "n", "total")
        .groupBy("start")
        .agg(*map(F.expr, agg_exprs))
    )
    return {row.start: row for row in slices.collect()}


def _are_contiguous(
    left: _KeyRange, right: _KeyRange, ranges: Sequence[_KeyRange]
) -> bool:
    """Return whether one of the compared ranges covers all keys between the two slices."""
    return any(
        r != _NULL_KEY_RANGE and r.low <= left.high and right.low <= r.high
        for r in ranges
    )


def _build_range_predicate(key: str, ranges: Sequence[_KeyRange]) -> str:
    return " OR ".join(
        f"{key} IS NULL" if low is None else f"{key} BETWEEN {low} AND {high}"
        for low, high in ranges
    )
