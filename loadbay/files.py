"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import threading
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local rename overwrites an existing file, so serialize check-and-rename across threads.
_RENAME_LOCK = threading.Lock()


class DataFile(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    written: int


class Folder:
    """A directory on any Hadoop file system. Path arguments are relative to its ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self.file_system = self._path_class(location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path as a string, for Spark reads and writes."""
        return f"{self.location}/{name}"

    def hadoop_path(self, name: str) -> JavaObject:
        """Return the full path as a Hadoop ``Path``, for calls to ``file_system``."""
        return self._path_class(self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self.file_system.exists(self.hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.file_system.getContentSummary(self.hadoop_path(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus(self.hadoop_path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def data_files(self, name: str) -> Iterator[DataFile]:
        """Yield the data files Spark reads for a table, recursing into partition directories."""
        for status in self.file_system.listStatus(self.hadoop_path(name)):
            path = status.getPath().toString()
            basename = path.rpartition("/")[2]
            if status.isDirectory():
                yield from (
                    self.data_files(f"{name}/{basename}") if "=" in basename else ()
                )
            elif not basename.startswith(("_", ".")):
                yield DataFile(path, status.getLen(), status.getModificationTime())

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if the path already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(self.hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file or directory. If the destination exists, do nothing and return False."""
        destination = self.hadoop_path(new_name)
        with _RENAME_LOCK:
            if self.file_system.exists(destination):
                return False
            self.file_system.mkdirs(destination.getParent())
            if self.file_system.rename(self.hadoop_path(name), destination):
                return True
            if self.file_system.exists(destination):
                return False
        raise OSError(f"Could not move {self.path(name)} to {self.path(new_name)}")
