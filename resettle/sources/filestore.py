"""Readers for the legacy file store, backed by a directory, a table, or a bucketed table.

Each implementation adds columns to a DataFrame that has a ``store_fname`` column. Jobs resolve all metadata
first and load content last, so binary data read from a directory or a bucketed table is never shuffled.
"""

import errno
import os
import stat
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resettle.errors import MigrationError
from resettle.folders import Folder
from resettle.functions.paths import blob_path, is_plain_name
from resettle.operators.joins import lookup_join, prefilter, prefilter_capacity
from resettle.operators.rules import first_match
from resettle.runtime import (
    fits_broadcast,
    run_scoped_scratch_path,
    create_local_df,
    materialize,
    materialize_with_counts,
    spread,
)
from resettle.sources.bucketed import BucketLayout, pack
from resettle.store import TableStore

# Bytes of file content a task buffers before yielding a batch to Spark.
_CHUNK_BYTES = 32 << 20

# Number of directory entries a task buffers before yielding a batch to Spark.
_CHUNK_NAMES = 10_000

# Concurrent requests per task. Remote stores are limited by latency rather than throughput.
_PARALLEL_OPENS = 16

# Maximum number of requests served by scanning a large file table. Beyond this, bucketing is cheaper.
_MAX_SCANS = 8

# Error codes for paths that cannot refer to a file. These are treated as missing files.
_MISSING_FILE_ERRNOS = (errno.ENOTDIR, errno.ENAMETOOLONG, errno.ELOOP)


class _FileResult(NamedTuple):
    size: int | None = None
    content: bytes | None = None
    unreadable: bool = False


class FileStore(ABC):
    """Base class for looking up files by name.

    Empty files count as present; null names and files without read permission count as missing. The ``with_*``
    methods also add an ``unreadable`` flag to distinguish permission errors from other missing files.
    """

    @abstractmethod
    def with_content(self, rows: DataFrame) -> DataFrame:
        """Add a ``content`` column, which is null for missing files."""

    @abstractmethod
    def with_size(self, rows: DataFrame) -> DataFrame:
        """Add an ``n_bytes`` column, which is null for missing files."""

    @abstractmethod
    def with_presence(
        self, rows: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``file_found`` flag without reading any content. See ``lookup_join`` for ``keys_like``."""

    @abstractmethod
    def read_all(self) -> DataFrame:
        """Return all files as ``(store_fname, content)``."""

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return all file sizes as ``(store_fname, n_bytes)``."""

    @abstractmethod
    def read_pieces(self, piece_bytes: int) -> DataFrame:
        """Return all files in chunks as ``(store_fname, n_bytes, piece, content)``.

        ``piece`` is the zero-based chunk index. An empty file produces one chunk.
        """

    def pack_into(self, store: TableStore, attachments: DataFrame) -> "BucketedFiles":
        """Copy all files into buckets, balanced according to the file references in ``attachments``."""
        pack(store, self.read_all(), self.sizes(), attachments)
        return BucketedFiles(store)


class PackedFileStore(FileStore):
    """A file store backed by a ``(store_fname, content)`` table with one row per file.

    A Bloom filter on the requested names limits which files are shuffled. If a request exceeds the filter's
    capacity or a large table is queried repeatedly, and ``get_attachments`` is provided, the table is bucketed
    once and shared by all flows.
    """

    def __init__(
        self, table: DataFrame, get_attachments: Callable[[], DataFrame] | None = None
    ):
        self._table, self._uses = table, get_attachments
        self._bucketed: BucketedFiles | None = None
        self._packing = threading.Lock()
        self._n_requests = 0

    def with_content(self, rows: DataFrame) -> DataFrame:
        spark = self._table.sparkSession
        if fits_broadcast(self._table):
            return self._lookup(spread(rows), self._table)
        with self._packing:
            self._n_requests += 1
            if self._uses and not self._bucketed and self._is_worth_packing(rows):
                self._bucketed = self.pack_into(
                    TableStore(spark, run_scoped_scratch_path(spark, "buckets")),
                    self._uses(),
                )
        if self._bucketed:
            return self._bucketed.with_content(rows)
        return self._lookup(
            rows, prefilter(self._table, rows, "store_fname"), heavy=True
        )

    def with_size(self, rows: DataFrame) -> DataFrame:
        return self._lookup(rows, self.sizes())

    def with_presence(
        self, rows: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        names = self._table.selectExpr("store_fname", "true AS file_found")
        return self._lookup(rows, names, keys_like=keys_like).withColumn(
            "file_found", F.isnotnull("file_found")
        )

    def read_all(self) -> DataFrame:
        return self._table.select("store_fname", "content")

    def sizes(self) -> DataFrame:
        return self._table.selectExpr(
            "store_fname", "bigint(length(content)) AS n_bytes"
        )

    def read_pieces(self, piece_bytes: int) -> DataFrame:
        files = self.read_all().selectExpr("*", "bigint(length(content)) AS n_bytes")
        chunk_expr = f"substring(content, int(piece * {piece_bytes}) + 1, {piece_bytes}) AS content"
        return files.withColumn(
            "piece", _explode_chunk_indexes(piece_bytes)
        ).selectExpr("store_fname", "n_bytes", "piece", chunk_expr)

    def _is_worth_packing(self, rows: DataFrame) -> bool:
        capacity = prefilter_capacity(self._table.sparkSession)
        if self._table.count() <= capacity:
            return False
        return (
            self._n_requests > _MAX_SCANS
            or rows.filter("store_fname IS NOT NULL").count() > capacity
        )

    @staticmethod
    def _lookup(rows: DataFrame, files: DataFrame, **hints: Any) -> DataFrame:
        return lookup_join(rows, files, "store_fname", **hints).withColumn(
            "unreadable", F.lit(False)
        )


class BucketedFiles(PackedFileStore):
    """A file store written by :meth:`FileStore.pack_into`. Uses a bucketed join to avoid shuffling content."""

    def __init__(self, store: TableStore):
        self._buckets = BucketLayout(store)
        super().__init__(self._buckets.files())

    def with_content(self, rows: DataFrame) -> DataFrame:
        return self._buckets.with_content(rows).withColumn("unreadable", F.lit(False))

    def sizes(self) -> DataFrame:
        return self._table.select("store_fname", "n_bytes")


class DirectoryFileStore(FileStore):
    """A file store in a directory accessible to all executors. Tasks open only the files their rows reference.

    Spark's ``binaryFile`` source is unsuitable: it lists the whole store in one process, and it skips
    empty files and names that start with ``_`` or ``.``.
    """

    def __init__(self, spark: SparkSession, root: str):
        folder = Folder(spark, root)
        if not folder.exists():
            raise MigrationError(f"the file store {root} does not exist")
        self._spark = spark
        self._filesystem, self._root = fs.FileSystem.from_uri(folder.uri)
        if isinstance(self._filesystem, fs.LocalFileSystem):
            self._root = os.path.realpath(self._root)

    def with_content(self, rows: DataFrame) -> DataFrame:
        return self._open(rows, read=True).drop("n_bytes")

    def with_size(self, rows: DataFrame) -> DataFrame:
        # Materialize so that a downstream sort or reuse does not query the file system again.
        return materialize(self._open(rows, read=False).drop("content"), "file-sizes")

    def with_presence(
        self, rows: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        sizes_df = self.with_size(rows).withColumnRenamed("n_bytes", "file_found")
        return sizes_df.withColumn("file_found", F.isnotnull("file_found"))

    def read_all(self) -> DataFrame:
        return (
            self.with_content(self._names())
            .filter("content IS NOT NULL")
            .drop("unreadable")
        )

    def sizes(self) -> DataFrame:
        return (
            self.with_size(self._names())
            .filter("n_bytes IS NOT NULL")
            .drop("unreadable")
        )

    def read_pieces(self, piece_bytes: int) -> DataFrame:
        # Each range read covers several chunks, and the ranges of one file are distributed across tasks.
        chunks_per_range = max(1, _CHUNK_BYTES // piece_bytes)
        ranges = spread(
            self.sizes().withColumn(
                "piece", _explode_chunk_indexes(piece_bytes, chunks_per_range)
            )
        )
        read_ranges = partial(
            _read_ranges, self._filesystem, self._root, piece_bytes, chunks_per_range
        )
        return ranges.mapInArrow(
            read_ranges, "store_fname string, n_bytes long, piece long, content binary"
        )

    def _names(self) -> DataFrame:
        # List directories breadth-first on the executors, so the tree can have any depth and width.
        list_entries = partial(_list_entries, self._filesystem, self._root)
        schema = "name string, is_folder boolean"
        folders = create_local_df(self._spark, [("",)], "name string")
        files_by_level = []
        while True:
            entries = spread(folders).mapInArrow(list_entries, schema)
            entries, counts = materialize_with_counts(
                entries, "file-names", folders="is_folder"
            )
            files_by_level.append(entries.filter("NOT is_folder"))
            if not counts["folders"]:
                break
            folders = entries.filter("is_folder").selectExpr(
                "concat(name, '/') AS name"
            )
        return reduce(DataFrame.union, files_by_level).selectExpr("name AS store_fname")

    def _open(self, rows: DataFrame, read: bool) -> DataFrame:
        rows = rows.drop("unreadable")
        schema = StructType(
            [
                *rows.schema,
                *StructType.fromDDL("n_bytes long, content binary, unreadable boolean"),
            ]
        )
        paths_df = spread(rows).withColumn(
            "_path", blob_path(self._root, F.col("store_fname"))
        )
        return paths_df.mapInArrow(
            partial(_open_files, self._filesystem, self._root, read), schema
        )


def scan_filestore(attachments: DataFrame, files: FileStore) -> DataFrame:
    """Read each distinct file referenced by ``attachments`` as ``(store_fname, status, n_bytes, content)``.

    ``status`` is ``read``, ``empty``, ``missing``, or ``unsafe`` if the name does not match the legacy
    system's file name format. This job never opens files with unsafe names.
    """
    names = (
        attachments.selectExpr("store_fname AS name")
        .filter("name IS NOT NULL")
        .distinct()
    )
    is_safe = is_plain_name(F.col("name"))
    content_df = files.with_content(
        names.withColumn("store_fname", F.when(is_safe, F.col("name")))
    )
    status = first_match(
        {
            "unsafe": ~is_safe,
            "missing": "content IS NULL",
            "empty": "length(content) = 0",
        },
        "read",
    )
    return content_df.withColumn("status", status).selectExpr(
        "name AS store_fname", "status", "bigint(length(content)) AS n_bytes", "content"
    )


def _explode_chunk_indexes(piece_bytes: int, every: int = 1) -> Column:
    return F.explode(
        F.expr(f"sequence(0L, greatest(n_bytes - 1, 0) DIV {piece_bytes}, {every})")
    )


def _read_ranges(
    filesystem: fs.FileSystem,
    root: str,
    piece_bytes: int,
    per_range: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_bytes = [], 0
    for request in (row for batch in batches for row in batch.to_pylist()):
        start = request["piece"] * piece_bytes
        with filesystem.open_input_file(f"{root}/{request['store_fname']}") as file:
            if file.size() != request["n_bytes"]:
                raise OSError(
                    f"{request['store_fname']} changed while it was being read"
                )
            data = file.read_at(
                min(per_range * piece_bytes, request["n_bytes"] - start), start
            )
        for chunk_index, offset in enumerate(
            range(0, max(len(data), 1), piece_bytes), request["piece"]
        ):
            chunks.append(
                request
                | {"piece": chunk_index, "content": data[offset : offset + piece_bytes]}
            )
        buffered_bytes += len(data)
        if buffered_bytes >= _CHUNK_BYTES // 2 or len(chunks) >= _CHUNK_NAMES:
            yield pa.RecordBatch.from_pylist(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.RecordBatch.from_pylist(chunks)


def _list_entries(
    filesystem: fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["name"].to_pylist())
    entries = (
        {"name": folder + name, "is_folder": is_folder}
        for folder in folders
        for name, is_folder in _iter_directory(
            filesystem, f"{root}/{folder}".rstrip("/")
        )
    )
    while entry_batch := list(islice(entries, _CHUNK_NAMES)):
        yield pa.RecordBatch.from_pylist(entry_batch)


def _iter_directory(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each direct child of ``folder``.

    Directory symlinks are not followed, because they could escape the root or form a cycle. Locally mounted
    directories are listed lazily; for other file systems, pyarrow only supports full listings.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        listing = filesystem.get_file_info(fs.FileSelector(folder))
        supported_entries = (
            entry
            for entry in listing
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        yield from ((entry.base_name, not entry.is_file) for entry in supported_entries)
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if (is_folder := entry.is_dir(follow_symlinks=False)) or os.path.isfile(
                entry
            ):
                yield entry.name, is_folder


def _open_files(
    filesystem: fs.FileSystem, root: str, read: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_file = partial(_open_file, filesystem, root, read)
    with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
        map_fn = map if isinstance(filesystem, fs.LocalFileSystem) else pool.map
        for batch in batches:
            paths, rows = batch["_path"].to_pylist(), batch.drop_columns("_path")
            files, buffered_bytes = [], 0
            for start in range(0, len(paths), _PARALLEL_OPENS):
                path_batch = paths[start : start + _PARALLEL_OPENS]
                unique_paths = set(path_batch)
                files_by_path = dict(zip(unique_paths, map_fn(open_file, unique_paths)))
                files += [files_by_path[path] for path in path_batch]
                buffered_bytes += sum(
                    len(files_by_path[path].content or b"") for path in path_batch
                )
                if buffered_bytes >= _CHUNK_BYTES or len(files) == len(rows):
                    yield (
                        rows.slice(0, len(files))
                        .append_column(
                            "n_bytes",
                            pa.array([file.size for file in files], pa.int64()),
                        )
                        .append_column(
                            "content",
                            pa.array([file.content for file in files], pa.binary()),
                        )
                        .append_column(
                            "unreadable",
                            pa.array([file.unreadable for file in files], pa.bool_()),
                        )
                    )
                    rows, files, buffered_bytes = rows.slice(len(files)), [], 0


def _open_file(
    filesystem: fs.FileSystem, root: str, read: bool, path: str | None
) -> _FileResult:
    """Return a file's size and, if ``read`` is true, its content.

    Potentially transient errors propagate so that Spark retries the task instead of dropping the file.
    """
    if path is None:
        return _FileResult()
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            path = os.path.realpath(path)
            if not path.startswith(os.path.join(root, "")) or not stat.S_ISREG(
                os.stat(path).st_mode
            ):
                return _FileResult()
        with filesystem.open_input_file(path) as file:
            return _FileResult(file.size(), file.read() if read else None)
    except PermissionError:
        return _FileResult(unreadable=True)
    except OSError as error:
        if isinstance(error, FileNotFoundError) or error.errno in _MISSING_FILE_ERRNOS:
            return _FileResult()
        raise
