"""Find and garbage-collect unreferenced table parts in an output directory.

A part is unreferenced if it is not reachable from the journal: either a later step superseded it, or the
step that wrote it failed before committing. Restart and rollback read only current tables, including
the archives of deleted records.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from resettle.errors import MigrationError
from resettle.folders import Folder
from resettle.store import OWN_PARTS, TableStore

_VERSION_PATTERN = re.compile("[0-9a-f]{16}")
_METADATA_DIRS = ("journal", "checkpoints")


@dataclass(frozen=True)
class UnreferencedPart:
    """A part directory eligible for deletion, with its size in bytes."""

    version: str
    path: str
    n_bytes: int


def dead_parts(store: TableStore, n_earlier: int = 0) -> list[UnreferencedPart]:
    """Return the parts not referenced by any table, either now or before any of the last ``n_earlier`` steps.

    Call only when no job is writing to the directory, because uncommitted parts also appear unreferenced.
    """
    current_store = TableStore(store.spark, store.root)
    if not current_store.n_steps:
        raise MigrationError(
            f"{store.root} has no journal, so nothing is known about what lies there"
        )
    reachable_versions = current_store.reachable(n_earlier)
    unreferenced_parts = (
        part
        for part in _iter_parts(store, store.root)
        if part[0] not in reachable_versions
    )
    return [
        UnreferencedPart(version, path, Folder(store.spark, path).n_bytes())
        for version, path in unreferenced_parts
    ]


def expire(store: TableStore, n_earlier: int = 0) -> list[UnreferencedPart]:
    """Delete the :func:`dead_parts` written by this run, and return those from other runs without deleting them.

    A DataFrame backed by a deleted part can no longer be evaluated, so save results before calling this.
    """
    retained_parts = []
    for part in dead_parts(store, n_earlier):
        if OWN_PARTS.get(part.version) == part.path:
            Folder(store.spark, OWN_PARTS.pop(part.version)).remove()
        else:
            retained_parts.append(part)
    return retained_parts


def _iter_parts(store: TableStore, path: str) -> Iterator[tuple[str, str]]:
    """Recursively yield the version and path of each part.

    Subdirectories with their own journal belong to another job and are skipped.
    """
    for name in Folder(store.spark, path).names():
        subdir = Folder(store.spark, f"{path}/{name}")
        if not subdir.exists() or name in _METADATA_DIRS or subdir.contains("journal"):
            continue
        if _VERSION_PATTERN.fullmatch(name) and path != store.root:
            yield name, f"{path}/{name}"
        else:
            yield from _iter_parts(store, f"{path}/{name}")
