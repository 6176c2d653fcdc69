"""Data sources for the legacy tables."""

import os
import threading
from abc import ABC, abstractmethod
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from resettle.errors import MigrationError
from resettle.folders import Folder
from resettle.operators.shaping import conform_to_schema
from resettle.sources.bucketed import SHARED_FILES_TABLE
from resettle.sources.filestore import (
    BucketedFiles,
    FileStore,
    DirectoryFileStore,
    PackedFileStore,
)
from resettle.sources.schemas import (
    DATABASE_TABLES,
    TABLE_SCHEMAS,
    check_schema,
    to_ddl,
)
from resettle.store import TableStore


class Source(ABC):
    """Base class for legacy data sources, providing schema-validated tables and a file store.

    Files are read from ``files_root``, which is either a directory of files or the output of
    ``pack_filestore``. If it is not set, they are read from the ``filestore`` table.
    """

    def __init__(self, spark: SparkSession, files_root: str | None = None):
        self.spark = spark
        self.files_root = files_root
        self._tables: dict[str, DataFrame] = {}
        self._files: FileStore | None = None
        self._opening = threading.Lock()

    def table(self, name: str) -> DataFrame:
        """Return a table with exactly its declared columns."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the existing and newly arriving files at a table's path."""
        raise MigrationError("only a folder of Parquet tables can be read as a stream")

    def files(self) -> FileStore:
        """Return the attachment file store, opening it on first use."""
        with self._opening:
            self._files = self._files or self._open_files()
        return self._files

    def check(self) -> None:
        """Validate all tables and the file store up front, so that the job fails fast if any is unusable."""
        for name in DATABASE_TABLES:
            self.table(name)
        self.files()

    def _open_files(self) -> FileStore:
        if self.files_root is None:
            return PackedFileStore(
                self.table("filestore"), partial(self.table, "ir_attachment")
            )
        if Folder(self.spark, self.files_root).contains(SHARED_FILES_TABLE):
            return BucketedFiles(TableStore(self.spark, self.files_root))
        return DirectoryFileStore(self.spark, self.files_root)

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read a table and validate its schema."""


class ParquetSource(Source):
    """A source backed by a directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, files_root: str | None = None):
        super().__init__(spark, files_root)
        self.folder = folder

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        try:
            schema = self.table(name).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # No files have arrived yet, so use the declared schema without validation.
            schema = to_ddl(TABLE_SCHEMAS[name])
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        # Streaming sources reject a single file path, but accept a glob that matches one file.
        return reader.parquet(
            path
            if Folder(self.spark, path).exists()
            else f"{self.folder}/{{{name}.parquet}}"
        )

    def _read(self, name: str) -> DataFrame:
        path = self._path(name)
        columns = check_schema(self.spark.read.parquet(path), name, TABLE_SCHEMAS[name])
        return self.spark.read.schema(to_ddl(columns)).parquet(path)

    def _path(self, name: str) -> str:
        if not Folder(self.spark, self.folder).contains(f"{name}.parquet"):
            raise MigrationError(f"{self.folder} has no table {name}")
        return f"{self.folder}/{name}.parquet"


class SnapshotSource(Source):
    """A source backed by tables extracted from the database or loaded from a dump."""

    def __init__(self, store: TableStore, files_root: str | None = None):
        super().__init__(store.spark, files_root)
        self.store = store

    def _read(self, name: str) -> DataFrame:
        df = self.store.read(name)
        return conform_to_schema(df, check_schema(df, name, TABLE_SCHEMAS[name]))


SourceLike = Source | str | os.PathLike


def open_source(
    spark: SparkSession, source: SourceLike, files_root: str | None = None
) -> Source:
    """Return ``source`` if it is already a ``Source``; otherwise open the snapshot or Parquet tables at that path."""
    if isinstance(source, Source):
        if files_root not in (None, source.files_root):
            raise ValueError("a Source brings its own files_root")
        return source
    store = TableStore(spark, os.fspath(source))
    return (
        SnapshotSource(store, files_root)
        if store.tables()
        else ParquetSource(spark, store.root, files_root)
    )
