"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from posixpath import dirname
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers with a different default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self, name: str = "") -> None:
        """Create this folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.child(name)))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._hadoop_path(self.child(pattern))) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the target exists or the rename fails."""
        source, target = (
            self._hadoop_path(self.child(entry_name)) for entry_name in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries the caller created in the same run."""
        self._files.delete(self._hadoop_path(self.child(name)), True)

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a small value to a new JSON file."""
        staging_file = f"_writing-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self.child(staging_file)))
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.create(dirname(name))
        self.rename(staging_file, name)

    def read_json(self, name: str) -> Any:
        """Read a value written by :meth:`write_json`."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return json.loads(self._streams.toByteArray(stream))
        finally:
            stream.close()
