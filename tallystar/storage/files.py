"""File utilities for any file system that Spark can read: HDFS, object stores or local disk."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import SparkSession


class SharedPath:
    """A path on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def fingerprint(self) -> tuple[int, int]:
        """Return the modification time and size, used to detect a replaced file or directory."""
        status = self._fs.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this directory that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if it already exists.

        Exactly one concurrent writer succeeds, because both HDFS renames and hard links on a
        mounted disk fail if the target exists. An object store must support atomic renames to
        give the same guarantee.
        """
        temp_path = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.pending"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            temp_uri = self._fs.resolvePath(temp_path._path).toUri()
            if temp_uri.getScheme() == "file":
                parent_dir = os.path.dirname(temp_uri.getPath())
                os.link(
                    temp_uri.getPath(), os.path.join(parent_dir, self._path.getName())
                )
            else:
                temp_path.move_to(self)
        finally:
            self._fs.delete(temp_path._path, False)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory without overwriting an existing target."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not rename {self} to {target}")

    def _matches(self, pattern: str) -> Sequence:
        escaped = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self._location)
        return (
            self._fs.globStatus(SharedPath(self._spark, f"{escaped}/{pattern}")._path)
            or []
        )


class TemporaryFolder(SharedPath):
    """A uniquely named directory, created under ``parent`` and deleted on application exit.

    These are the only paths the library deletes, apart from temporary files for atomic writes
    and task-local copies.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def is_mounted(location: str) -> bool:
    """Return whether a location is a plain path or a ``file:`` URI."""
    return urlparse(str(location)).scheme in ("", "file")


def mounted_path(location: str) -> str:
    """Convert a location to a local path, for libraries that cannot use Spark's file systems."""
    parts = urlparse(str(location))
    if not is_mounted(location):
        raise ValueError(f"{location} is not on a mounted file system")
    return parts.path if parts.scheme else os.path.abspath(location)
