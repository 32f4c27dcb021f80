"""File system operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so they work on any path Spark can write to. They never process table rows.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_RUN_ID = uuid4().hex[:8]


def unique_name(prefix: str) -> str:
    """Generate a unique name that includes the current run id."""
    return f"{prefix}_{_RUN_ID}_{uuid4().hex[:12]}"


def is_from_this_run(name: str) -> bool:
    """Return whether `unique_name` generated this name in the current process."""
    return re.fullmatch(rf"\w+_{_RUN_ID}_[0-9a-f]+", name) is not None


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for every reader."""
        return self._system.makeQualified(self._entry()).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry, or of this directory if `name` is empty."""
        return f"{self.path}/{name}" if name else self.path

    def _entry(self, name: str = ""):
        return self._path_class(self.path_of(name))

    def _statuses(self, name: str):
        entry = self._entry(name)
        return self._system.listStatus(entry) if self._system.exists(entry) else ()

    def _visible(self, name: str, folders: bool):
        for status in self._statuses(name):
            child_name = status.getPath().getName()
            if (
                not child_name.startswith(("_", "."))
                and status.isDirectory() == folders
            ):
                yield child_name

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._entry(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of an entry's non-hidden subdirectories."""
        return sorted(self._visible(name, folders=True))

    def has_data_files(self, name: str = "") -> bool:
        """Return whether an entry directly contains any files, ignoring hidden and marker files."""
        return any(self._visible(name, folders=False))

    def size(self, name: str = "") -> int:
        """Return the total size of an entry in bytes."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise FileExistsError if it already exists."""
        temp_name = unique_name(f"{name}.draft")
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.path_of(name))

    def move(self, name: str, destination: str) -> None:
        """Move an entry to `destination`, a full path that must not already exist."""
        target = self._path_class(destination)
        if self._system.exists(target):
            raise FileExistsError(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._entry(name), target):
            raise OSError(f"could not move {self.path_of(name)} to {destination}")

    def remove(self, name: str) -> None:
        """Delete an entry named by `unique_name` in this run, or a partition of one. Otherwise raise ValueError."""
        if not is_from_this_run(re.sub(r"/part=-?\d+$", "", name)):
            raise ValueError(f"{self.path_of(name)} was not made by this run")
        self._system.delete(self._entry(name), True)
