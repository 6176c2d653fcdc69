"""Read and write small metadata files on any file system configured for Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: a local path, or an HDFS or object store URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path without percent-encoding, as Spark's readers and writers expect."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def contains(self, name: str) -> bool:
        """Check whether the directory contains a file or subdirectory called ``name``."""
        return self._fs.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """The sorted names of the folder's entries; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete the directory. Intended for directories created by the current run."""
        self._fs.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        final_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{final_path.toString()} was written by another job")

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion when Spark exits. Do nothing if it already exists."""
        if not self._fs.exists(self._path):
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its name, and delete it when the context exits."""
        name = f"temporary-{uuid.uuid4().hex}"
        subfolder = self._new_path(self._path, name)
        self._fs.mkdirs(subfolder)
        try:
            yield name
        finally:
            self._fs.delete(subfolder, True)
