"""File system helpers for any Hadoop-compatible storage that Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

DeleteFn = Callable[[str], None]
"""Callback that deletes a folder. The store's owner supplies it, since the library deletes only its own scratch data."""


@dataclass(frozen=True)
class HadoopFolder:
    """A path with the file operations that the DataFrame API lacks. Like Spark, it uses the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def in_hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self.in_hadoop()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        fs, path = self.in_hadoop()
        fs.mkdirs(path)

    def claim(self) -> HadoopFolder:
        """Mark this path as library-managed output that a rerun may overwrite, and return it.

        An existing path without the marker raises ``FileExistsError``, so a mistyped output path cannot destroy data.
        """
        parent, _, name = self.path.rpartition("/")
        marker = HadoopFolder(self.spark, f"{parent}/.{name}.flowloom")
        if not marker.exists():
            if self.exists():
                raise FileExistsError(
                    f"{self.path} exists but lacks the library's marker {marker.path}"
                )
            marker.write_json({})
        return self

    def uri(self) -> str:
        """Return the fully qualified URI, for use outside Spark."""
        fs, path = self.in_hadoop()
        return fs.makeQualified(path).toUri().toString()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if this folder does not exist."""
        fs, path = self.in_hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self.in_hadoop()
        return fs.getContentSummary(path).getLength()

    def entries(self) -> int:
        """Return the number of files and folders directly inside this folder."""
        fs, path = self.in_hadoop()
        return len(fs.listStatus(path)) if fs.exists(path) else 0

    def _write(self, content: bytes) -> None:
        fs, path = self.in_hadoop()
        with closing(fs.create(path, True)) as stream:
            stream.write(content)

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically add a small file to this folder by renaming a ``_``-prefixed temp file, which Spark ignores."""
        temp_file = self / f"_{name}"
        temp_file._write(content)
        fs, path = (self / name).in_hadoop()
        if not fs.rename(temp_file.in_hadoop()[1], path):
            raise OSError(f"could not rename {temp_file.path}")

    def write_json(self, document: Mapping) -> None:
        """Write a small JSON document, such as a run summary, as a single file at this path."""
        self._write(
            json.dumps(document, ensure_ascii=False, indent=2, default=str).encode()
            + b"\n"
        )

    def read_json(self) -> dict:
        """Read the small JSON document at this path. Return an empty dict if it is missing or partially written."""
        fs, path = self.in_hadoop()
        if not fs.exists(path):
            return {}
        with closing(fs.open(path)) as stream:
            content = stream.readAllBytes()
        try:
            return json.loads(content)
        except ValueError:
            return {}
