"""File and folder operations on shared storage, outside of Spark reads and writes.

``SharedPath`` is used on the driver and wraps Spark's Hadoop file systems.
``TaskPath`` is used in Python workers, which have no JVM access, and wraps Arrow's file systems.
Both write to a hidden staging file and then rename it, so an interruption leaves no partial file.
"""

from __future__ import annotations

import copy
import json
import posixpath
import shutil
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3"}


def _staging_name() -> str:
    return f".draft-{uuid.uuid4().hex}"


class SharedPath:
    """A driver-side path resolved by the Spark session. Join child paths with ``/``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on driver and executors."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self, pattern: str = "*") -> list[str]:
        """List the child names that match a glob pattern. Empty if the folder is missing."""
        return sorted(status.getPath().getName() for status in self._listing(pattern))

    def children_with(self, pattern: str, file_name: str) -> list[str]:
        """List the matching subfolders that contain ``file_name``."""
        return [
            name
            for name in self.children(pattern)
            if (self / name / file_name).exists()
        ]

    def count(self, pattern: str = "*") -> int:
        """Count the matching ``children`` without fetching each name from the JVM."""
        return len(self._listing(pattern))

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> bool:
        """Write ``value`` as JSON unless the file exists. Returns whether this call created it."""
        if self.exists():
            return False
        staging_path = self._hadoop.Path(self._path.getParent(), _staging_name())
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        return self._fs.rename(staging_path, self._path)

    def _listing(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))


@dataclass(frozen=True)
class TaskPath:
    """An executor-side path. Create it from ``SharedPath.uri()`` and join children with ``/``."""

    fs: arrow_fs.FileSystem
    path: str

    @classmethod
    def from_uri(cls, uri: str) -> TaskPath:
        scheme, _, rest = uri.partition(":")
        return cls(
            *arrow_fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            )
        )

    def __truediv__(self, name: str) -> TaskPath:
        return TaskPath(self.fs, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.fs.get_file_info(self.path).type != arrow_fs.FileType.NotFound

    def file_names(self) -> list[str]:
        """List the file names in this folder. Empty if the folder is missing."""
        listing = self.fs.get_file_info(
            arrow_fs.FileSelector(self.path, allow_not_found=True)
        )
        return [info.base_name for info in listing if info.is_file]

    def open(self) -> BinaryIO:
        return self.fs.open_input_stream(self.path, compression=None)

    def create(self, content: BinaryIO) -> bool:
        """Copy the stream into this file unless it exists. Returns whether this call created it."""
        if self.exists():
            return False
        folder = posixpath.dirname(self.path)
        self.fs.create_dir(folder)
        staging_path = f"{folder}/{_staging_name()}"
        with self.fs.open_output_stream(staging_path, compression=None) as out:
            shutil.copyfileobj(content, out)
        self.fs.move(staging_path, self.path)
        return True
