"""Basic file operations on any file system that Spark supports, through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists and renames directories, and reads and writes small text files. Deletes only its own temp directories."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._make_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists under the root."""
        return self._system.exists(self._path(name))

    def is_vacant(self) -> bool:
        """Return whether the root is missing or an empty directory."""
        return not self.exists() or not len(self._system.listStatus(self._path("")))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern, without fetching their names."""
        return len(self._matches(pattern))

    def parent_and_name(self) -> tuple[Self, str]:
        """Return a client for the parent directory, and the root's base name."""
        root = self._system.makeQualified(self._make_path(self.root))
        return type(self)(self._spark, root.getParent().toString()), root.getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, f"{self.root}/{name}")

    def rename(self, name: str, new_path: str) -> None:
        """Move a file or directory to a full path on the same file system; fail if the target exists."""
        target = self._make_path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(name), target
        ):
            raise FileExistsError(
                f"{new_path} was written by another job in the meantime."
            )

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Yield the path of a hidden temporary directory under the root, and delete it on exit."""
        name = f"_scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        try:
            yield f"{self.root}/{name}"
        finally:
            self._system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._make_path(f"{self.root}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
