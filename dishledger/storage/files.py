"""Read and write small files on any file system that Spark is configured for."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWrite(RuntimeError):
    """Raised on a conflict with a concurrent writer. Nothing was changed, so the load is safe to retry."""


class Folder:
    """A folder on a Hadoop file system. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._at(""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._at(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._file_system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read the full contents of a small file as text."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically write text to a new file. See `write_new_bytes`."""
        self.write_new_bytes(name, text.encode())

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file. An existing file is never overwritten."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `ConcurrentWrite` if the target already exists."""
        target = self._at(new_name)
        if self._file_system.exists(target) or not self._file_system.rename(
            self._at(name), target
        ):
            raise ConcurrentWrite(f"{self.path}/{new_name} is already there")


class TemporaryFolder(Folder):
    """A uniquely named folder, created on initialization and deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/step-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._at(""), True)
        self._file_system.cancelDeleteOnExit(self._at(""))


class Journal:
    """An append-only log of numbered JSON entries. Appends are atomic, and the latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, including its `number`, or None if the journal is empty.

        Entry numbers are contiguous, so this uses binary search instead of listing the folder.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.has(f"{number:010d}.json")

        low, high = -1, 0
        while not is_missing(high):
            low, high = high, 2 * high + 2
        number = low + bisect_left(range(low + 1, high), True, key=is_missing)
        return (
            json.loads(self._folder.read_text(f"{number:010d}.json"))
            if number >= 0
            else None
        )

    def add(self, entry: dict[str, Any], after: dict[str, Any] | None) -> None:
        """Append an entry following `after`, the entry previously returned by `last`. Numbering starts at 0."""
        number = after["number"] + 1 if after else 0
        self._folder.write_new_text(
            f"{number:010d}.json", json.dumps({**entry, "number": number}) + "\n"
        )
