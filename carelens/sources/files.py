"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root_path)

    @property
    def url(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._root.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern))
        ]

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if `name` already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def exists(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. Fails if `new_name` already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"Another job has already written {self.url}/{new_name}."
            )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


class ScratchFolder(Folder):
    """A randomly named temporary folder. This run owns it, so it is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/carelens-step-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Remove the folder now."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._files.deleteOnExit(self._root)


class Journal:
    """A persistent commit log of JSON files numbered consecutively from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.number = self._find_highest()
        self.latest: dict[str, Any] = {}
        if self.number:
            self.latest = json.loads(self._folder.read_text(_entry_name(self.number)))

    def add(self, entry: dict[str, Any]) -> None:
        """Commit a new entry. Fails if another job has committed one since this journal was opened."""
        self._folder.add_text(
            _entry_name(self.number + 1), json.dumps(entry, indent=1, sort_keys=True)
        )
        self.number += 1
        self.latest = entry

    def _find_highest(self) -> int:
        """Find the latest entry number by exponential search, to avoid listing the full history."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_entry_name(number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"
