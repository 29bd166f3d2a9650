"""Small-file operations on any file system that Spark can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import SparkSession

# Splits a URI into its optional scheme and authority (group 1) and its path (group 2).
URI_PATTERN = re.compile(r"((?:[^/:]+:)?(?://[^/]*)?)(.*)", re.DOTALL)


class Folder:
    """A directory on a Hadoop-compatible file system, e.g. HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded URI, as expected by libraries other than Spark."""
        return self._location.toUri().toASCIIString()

    def create(self) -> Folder:
        self._fs.mkdirs(self._location)
        return self

    def path(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def names_in(self, name: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path(name))

    def _entry(self, name: str):
        return self._new_path(self.path(name))


class OwnedFolder(Folder):
    """A new, uniquely named directory under `parent`. The library only ever deletes these."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._location, True)


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return each path's `Folder.uri`, querying the JVM once per file system, not once per path."""

    @cache
    def qualify_base(base_path: str) -> tuple[str, str]:
        return URI_PATTERN.fullmatch(Folder(spark, base_path).uri).groups()

    def qualify_path(path: str) -> str:
        origin, subpath = URI_PATTERN.fullmatch(path).groups()
        origin, base = qualify_base(
            f"{origin}/" if origin or subpath.startswith("/") else "."
        )
        return origin + posixpath.normpath(posixpath.join(base, subpath.lstrip("/")))

    return [qualify_path(str(path)) for path in paths]
