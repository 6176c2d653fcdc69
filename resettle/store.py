"""Transactional table storage for a job's output directory, backed by a journal of committed steps.

Every write goes to a new subdirectory and becomes visible only once its step commits an entry to ``journal/``.
As a result, a failed job leaves existing tables intact, a restart can identify completed steps, and no
data is ever overwritten. Only one job at a time may write to a directory.

Small updates and deletes are merge-on-read and do not rewrite the table. These amendments are stored under
``patches/`` or ``deletions/``, and readers join them only to the parts whose key ranges they overlap.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resettle.bucketing import read_bucketed, write_bucketed
from resettle.errors import MigrationError
from resettle.folders import Folder
from resettle.operators import amendments
from resettle.runtime import create_local_df, scratch_path

# Readers load a whole row group into memory. Rows may contain multi-megabyte files, so keep row groups
# small and check their size far more often than Parquet does by default.
PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

# Number of same-level log parts that are merged into one.
FOLD_EVERY = 8

# Compact a table once its amendments exceed this fraction of its rows, which bounds write amplification.
REWRITE_FRACTION = 0.25

# Target rows per shard (subdirectory) and maximum shard count for a hash-partitioned part.
ROWS_PER_SHARD = 1 << 18
MAX_SHARDS = 1 << 16
_SHARD_COLUMN = "key_shard"

_AMENDMENTS = {
    "deletions": amendments.apply_deletions,
    "patches": amendments.apply_patches,
}

# Paths of the parts created by this run, keyed by version.
OWN_PARTS: dict[str, str] = {}


@dataclass(frozen=True)
class Part:
    """Metadata for a single write to a table, stored in the subdirectory ``<table>/<version>``.

    Attributes:
        level: Compaction level, i.e. the number of times its data has been merged.
        keys: Min and max of the first column, if that column is a ``bigint`` with no nulls.
        n_buckets: Number of buckets, if bucketed by the first column.
        n_shards: Number of shards, if hash-partitioned by the first column. Always a power of two.
        empty_shards: IDs of the shards that contain no rows.
        written: Sequence number of the step that wrote it, set on commit.
    """

    table: str
    version: str
    file_format: str
    schema: str
    level: int = 0
    n_rows: int | None = None
    keys: Sequence[int] | None = None
    n_buckets: int | None = None
    n_shards: int | None = None
    empty_shards: Sequence[int] = ()
    written: int = 0

    def may_hold(self, keys: Sequence[int] | None) -> bool:
        """Return whether this part may contain a key in the inclusive range ``keys`` (unbounded if None)."""
        disjoint = (
            self.keys and keys and (keys[1] < self.keys[0] or self.keys[1] < keys[0])
        )
        return self.n_rows != 0 and not disjoint

    def is_met_by(self, amendment: "Part") -> bool:
        """Return whether the patches or deletions in ``amendment`` may affect this part's rows."""
        return amendment.written > self.written and self.may_hold(amendment.keys)


class TableStore:
    """Manages the tables under ``root``. If no root is given, uses scratch space for a dry run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "trial")
        self.n_steps = 0
        self._journal = Folder(spark, f"{self.root}/journal")
        self._facts: dict[str, dict[str, Any]] = {}
        self._last_facts: dict[str, Any] = {}
        self._parts: dict[str, Part] = {}
        self._retired: dict[str, int] = {}
        for name in self._journal.names():
            if name.endswith(".json"):
                self._take_in(json.loads(self._journal.read_text(name)))

    def tables(self) -> list[str]:
        """Return the names of the stored tables."""
        return sorted({part.table for part in self._parts.values()})

    def parts(self, table: str) -> list[Part]:
        """Return a table's active parts, excluding amendments."""
        return [part for part in self._parts.values() if part.table == table]

    def amendments(self, table: str) -> list[Part]:
        """Return the patches and deletions not yet compacted into a table."""
        return [part for kind in _AMENDMENTS for part in self.parts(f"{kind}/{table}")]

    def path(self, part: Part) -> str:
        """Return the directory of a part."""
        return f"{self.root}/{part.table}/{part.version}"

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories for external readers. Call :meth:`compact` first."""
        return [self.path(part) for part in self.parts(table)]

    def read(
        self,
        table: str,
        if_absent: StructType | str | None = None,
        within: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table as of the last commit. If it is missing, return an empty DataFrame with schema ``if_absent``.

        ``within`` is the inclusive key range to read. Parts outside it are pruned before file listing.
        """
        if not (parts := self.parts(table)):
            if if_absent is None:
                raise MigrationError(f"{self.root} has no table {table}")
            return create_local_df(self.spark, [], if_absent)
        if within is None:
            return self._read_amended(parts, parts[-1].schema)
        rows = self._read_amended(
            [part for part in parts if part.may_hold(within)] or parts[-1:],
            parts[-1].schema,
        )
        return rows.filter(F.col(rows.columns[0]).between(*within))

    def read_parts(self, parts: Sequence[Part], schema: str | None = None) -> DataFrame:
        """Read parts of one table without applying amendments. Defaults to the last part's schema."""
        schema = schema or parts[-1].schema
        if len(parts) == 1 and parts[0].n_buckets:
            key = StructType.fromDDL(schema).names[0]
            path = Folder(self.spark, self.path(parts[0])).qualified
            return read_bucketed(self.spark, path, schema, key, parts[0].n_buckets)
        paths = [self.path(part) for part in parts]
        is_sharded = any(part.n_shards for part in parts)
        return self.spark.read.load(
            paths, parts[-1].file_format, schema, recursiveFileLookup=is_sharded
        )

    def read_shards(
        self,
        table: str,
        keys: DataFrame,
        if_absent: StructType | str,
        within: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the shards that may contain ``keys`` from a table written by ``append_to_hashed_log``.

        Other shards are never listed or opened, regardless of key distribution. ``keys`` must have one column of
        the same type as the table's first. Only shard IDs are collected to the driver, at most ``MAX_SHARDS``.
        """
        parts = [part for part in self.parts(table) if part.may_hold(within)]
        paths = [self.path(part) for part in parts if not part.n_shards]
        if sharded_parts := [part for part in parts if part.n_shards]:
            shard_expr = _shard_id(keys, max(part.n_shards for part in sharded_parts))
            shard_ids = [
                shard for (shard,) in keys.select(shard_expr).distinct().collect()
            ]
            for part in sharded_parts:
                shards = {shard % part.n_shards for shard in shard_ids}.difference(
                    part.empty_shards
                )
                paths += [
                    f"{self.path(part)}/{_SHARD_COLUMN}={shard}"
                    for shard in sorted(shards)
                ]
        if not paths:
            return create_local_df(self.spark, [], if_absent)
        return self.spark.read.load(
            paths, parts[-1].file_format, parts[-1].schema, recursiveFileLookup=True
        )

    def is_worth_rewriting(self, table: str, n_changed: int = 0) -> bool:
        """Return whether pending amendments plus ``n_changed`` more rows exceed the compaction threshold."""
        n_amended = n_changed + sum(part.n_rows for part in self.amendments(table))
        return n_amended > REWRITE_FRACTION * sum(
            part.n_rows or 0 for part in self.parts(table)
        )

    def compact(self, table: str) -> None:
        """Merge a table's pending amendments into the affected parts. Query results are unchanged."""
        if pending := self.amendments(table):
            parts = self.parts(table)
            affected = [part for part in parts if any(map(part.is_met_by, pending))]
            with self.step(f"compact/{table}") as step:
                step.retired += [part.version for part in (*affected, *pending)]
                if affected:
                    step.append(table, self._read_amended(affected, parts[-1].schema))

    def reachable(self, n_earlier: int = 0) -> set[str]:
        """Return the versions of all active parts and of those retired in the last ``n_earlier`` steps."""
        recently_retired = {
            version
            for version, step in self._retired.items()
            if step > self.n_steps - n_earlier
        }
        return recently_retired | self._parts.keys()

    def finished(self, step: str) -> bool:
        """Return whether a step with this name has been committed."""
        return step in self._facts

    def facts(self, step: str) -> dict[str, Any]:
        """Return the metadata of the last committed step with this name, or an empty dict if absent or undone."""
        return self._facts.get(step, {})

    def last_fact(self, name: str) -> Any:
        """Return the latest value recorded by any step for this metadata key, or None."""
        return self._last_facts.get(name)

    def check_destination(self, destination: str) -> None:
        """Raise if the store was used for another destination, since its IDs and completed steps would not apply."""
        if (previous := self.last_fact("destination")) not in (None, destination):
            raise MigrationError(
                f"{self.root} holds a migration to {previous}, not to {destination}"
            )

    @contextmanager
    def step(self, name: str) -> Iterator["Step"]:
        """Open a step that commits atomically on exit. Nothing is committed if the block raises."""
        step = Step(self, name)
        yield step
        step.commit()

    def note(self, name: str, **facts: Any) -> None:
        """Commit a metadata-only step."""
        with self.step(name) as step:
            step.facts |= facts

    def _read_amended(self, parts: Sequence[Part], schema: str) -> DataFrame:
        pending = self.amendments(parts[0].table)
        affected = [part for part in parts if any(map(part.is_met_by, pending))]
        if not affected:
            return self.read_parts(parts, schema)
        versioned_dfs = (
            self.read_parts(list(step_parts), schema).withColumn(
                amendments.WRITTEN_COLUMN, F.lit(step_number)
            )
            for step_number, step_parts in groupby(affected, lambda part: part.written)
        )
        rows = reduce(DataFrame.union, versioned_dfs)
        for kind, apply_fn in _AMENDMENTS.items():
            log = self.parts(f"{kind}/{parts[0].table}")
            if relevant := [
                amendment
                for amendment in log
                if any(part.is_met_by(amendment) for part in affected)
            ]:
                rows = apply_fn(rows, self.read_parts(relevant))
        rows = rows.drop(amendments.WRITTEN_COLUMN)
        unaffected = [part for part in parts if part not in affected]
        return rows.union(self.read_parts(unaffected, schema)) if unaffected else rows

    def _commit(self, step: "Step") -> None:
        entry = {
            "step": step.name,
            "facts": step.facts,
            "undone": step.undone,
            "retired": step.retired,
        }
        entry["added"] = [
            asdict(replace(part, written=self.n_steps + 1)) for part in step.added
        ]
        self._journal.publish_text(
            f"{self.n_steps + 1:08d}.json", json.dumps(entry, indent=1)
        )
        self._take_in(entry)

    def _take_in(self, entry: dict[str, Any]) -> None:
        self.n_steps += 1
        self._facts |= {name: {} for name in entry.get("undone", ())}
        self._facts[entry["step"]] = entry["facts"]
        self._last_facts |= entry["facts"]
        self._retired |= {
            version: self.n_steps
            for version in entry["retired"]
            if self._parts.pop(version, None)
        }
        self._parts |= {part["version"]: Part(**part) for part in entry["added"]}


class Step:
    """An atomic set of writes. Committing records ``facts`` and clears the metadata of the steps in ``undone``.

    A step allows one patch and one delete per table. Both apply only to rows written by earlier steps.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name
        self.facts: dict[str, Any] = {}
        self.undone: list[str] = []
        self.retired: list[str] = []
        self.added: list[Part] = []
        self._amended: dict[tuple[str, str], int] = {}

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table without rewriting it, and return them as stored."""
        return self._add(self._write(table, rows))

    def replace(
        self, table: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Write a new version of a table and return it as stored. ``options`` are passed to the DataFrameWriter."""
        self.retire(table)
        return self._add(self._write(table, rows, file_format, **options))

    def replace_bucketed(self, table: str, rows: DataFrame, n_buckets: int) -> None:
        """Write a new version of a table bucketed by its first column, so joins on that key do not shuffle it."""
        self.retire(table)
        part = replace(self._new_part(table, rows, "parquet"), n_buckets=n_buckets)
        path = Folder(self.store.spark, self.store.path(part)).qualified
        write_bucketed(rows, path, rows.columns[0], n_buckets, PARQUET_OPTIONS)
        self.added.append(part)

    def append_to_log(
        self, table: str, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append to a table that receives many small writes, and return the rows as stored.

        Uses tiered compaction: once enough parts share a level, ``merge_fn`` merges them into one. Both the
        part count and write amplification therefore grow logarithmically with the number of writes.
        """
        part = self._write(table, rows)
        self._add_to_log(part, merge_fn)
        return self.store.read_parts([part])

    def append_to_hashed_log(
        self,
        table: str,
        rows: DataFrame,
        n_rows: int,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Like ``append_to_log``, but hash-partition rows by their first column for ``read_shards`` lookups.

        Each part's shard count scales with its size, estimated by ``n_rows``. This keeps shard size stable as
        the log grows and avoids creating extra files for small writes.
        """
        part = self._write_hashed(table, rows, n_rows)
        self._add_to_log(part, merge_fn, hashed=True)
        return self.store.read_parts([part])

    def patch(self, table: str, rows: DataFrame) -> None:
        """Overwrite fields, even with nulls. ``rows`` has the table's first column as a unique key, then the fields."""
        schema = self.store.read(table).schema
        typed_df = rows.select(
            *(F.col(name).cast(schema[name].dataType) for name in rows.columns)
        )
        patches = amendments.as_patches(typed_df, self.store.n_steps)
        if prior_parts := self.store.parts(f"patches/{table}"):
            # Parts are read with the latest part's schema, so it must include all earlier columns.
            patches = patches.unionByName(
                self.store.read_parts(prior_parts[-1:]).limit(0),
                allowMissingColumns=True,
            )
        self._amend("patches", table, patches, amendments.latest_patches)

    def delete(self, table: str, keys: DataFrame) -> Part:
        """Delete rows matching ``keys``, which must start with the table's first column. Return the deletion part."""
        deletions = amendments.as_deletions(keys, self.store.n_steps)
        return self._amend("deletions", table, deletions, amendments.latest_deletions)

    def retire(self, table: str) -> None:
        """Logically remove the parts that earlier steps wrote to a table. The files are not deleted."""
        self.retired += [
            part.version
            for part in (*self.store.parts(table), *self.store.amendments(table))
        ]

    def commit(self) -> None:
        """Commit the writes, then compact any amended table that exceeds the compaction threshold."""
        for (_, table), as_of in self._amended.items():
            if any(
                part.written > as_of
                for part in (*self.store.parts(table), *self.store.amendments(table))
            ):
                raise MigrationError(
                    f"another step wrote to {table} while {self.name} was amending it"
                )
        self.store._commit(self)
        for table in sorted({table for _, table in self._amended}):
            if self.store.is_worth_rewriting(table):
                self.store.compact(table)

    def _amend(
        self,
        kind: str,
        table: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> Part:
        if (kind, table) in self._amended:
            raise ValueError(f"{self.name} has written {kind} of {table} already")
        self._amended[kind, table] = self.store.n_steps
        part = self._write(f"{kind}/{table}", rows)
        if part.n_rows:
            self._add_to_log(part, merge_fn)
        return part

    def _add(self, part: Part) -> DataFrame:
        self.added.append(part)
        return self.store.read_parts([part])

    def _add_to_log(
        self,
        part: Part,
        merge_fn: Callable[[DataFrame], DataFrame],
        hashed: bool = False,
    ) -> None:
        while (
            len(
                peers := [
                    p for p in self.store.parts(part.table) if p.level == part.level
                ]
            )
            + 1
            >= FOLD_EVERY
        ):
            self.retired += [peer.version for peer in peers]
            rows = merge_fn(self.store.read_parts([*peers, part]))
            n_rows = sum(p.n_rows or 0 for p in (*peers, part))
            merged = (
                self._write_hashed(part.table, rows, n_rows)
                if hashed
                else self._write(part.table, rows)
            )
            part = replace(merged, level=part.level + 1)
        self.added.append(part)

    def _new_part(self, table: str, rows: DataFrame, file_format: str) -> Part:
        part = Part(
            table, uuid.uuid4().hex[:16], file_format, rows.schema.toNullable().toDDL()
        )
        OWN_PARTS[part.version] = self.store.path(part)
        return part

    def _write(
        self, table: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> Part:
        part, observation, (name, dtype) = (
            self._new_part(table, rows, file_format),
            Observation(),
            rows.dtypes[0],
        )
        key = f"`{name}`" if dtype == "bigint" else "bigint(NULL)"
        metrics = (
            "count(*) AS n_rows",
            f"if(count({key}) = count(*), min({key}), NULL) AS low",
            f"max({key}) AS high",
        )
        writer = rows.observe(observation, *map(F.expr, metrics)).write.options(
            **PARQUET_OPTIONS
        )
        writer.save(self.store.path(part), file_format, **options)
        n_rows, min_key, max_key = observation.get.values()
        return replace(
            part, n_rows=n_rows, keys=None if min_key is None else [min_key, max_key]
        )

    def _write_hashed(self, table: str, rows: DataFrame, n_rows: int) -> Part:
        key = rows.columns[0]
        n_shards = min(
            1 << (max(n_rows - 1, 0) // ROWS_PER_SHARD).bit_length(), MAX_SHARDS
        )
        if n_shards == 1:
            return self._write(table, rows.sortWithinPartitions(key))
        # The row hash and source partition ID let a skewed key, and even exact duplicates, span range partitions.
        sharded = rows.withColumns(
            {
                _SHARD_COLUMN: _shard_id(rows, n_shards),
                "_origin": F.spark_partition_id(),
            }
        )
        shuffled = sharded.repartitionByRange(
            _SHARD_COLUMN, key, F.xxhash64(*rows.columns), "_origin"
        ).drop("_origin")
        part = self._write(
            table,
            shuffled.sortWithinPartitions(_SHARD_COLUMN, key),
            partitionBy=_SHARD_COLUMN,
        )
        dir_entries = set(Folder(self.store.spark, self.store.path(part)).names())
        empty_shards = [
            shard
            for shard in range(n_shards)
            if f"{_SHARD_COLUMN}={shard}" not in dir_entries
        ]
        return replace(
            part,
            schema=rows.schema.toNullable().toDDL(),
            n_shards=n_shards,
            empty_shards=empty_shards,
        )


def _shard_id(rows: DataFrame, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(rows.columns[0]), F.lit(n_shards))
