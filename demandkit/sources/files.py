"""Folder listing and small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._location)

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``. The target must not exist, but its parent must."""
        target = self._path_class(path)
        if self._system.exists(target) or not self._system.rename(
            self._location, target
        ):
            raise OSError(f"Could not move {self.path} to {path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created during this run."""
        self._system.delete(self._location, True)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._path_class(self.child(name)))

    def has_file(self, name: str) -> bool:
        """Return whether the folder contains a regular file with this name."""
        return self._system.isFile(self._path_class(self.child(name)))

    def names(self) -> Iterator[str]:
        """Lazily yield the entry names, in no particular order."""
        if self._system.isDirectory(self._location):
            entries = self._system.listStatus(self._location)
            yield from (entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._system.getContentSummary(
            self._path_class(self.child(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path_class(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        temp_path = self._path_class(self.child(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path_class(self.child(name))):
            raise OSError(f"Could not create {self.child(name)}")
