"""Small-file operations on any Spark-accessible storage, using Hadoop on the driver and Arrow on executors."""

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a scheme-qualified Hadoop path."""
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """Provides file operations on paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString().rstrip("/")
        self._coined: set[str] = set()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def coin_name(self, prefix: str) -> str:
        """Generate and register a unique name. An instance can only delete paths whose names it generated."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._coined.add(name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a subfolder, at any depth, if this instance generated its name. Return whether it was deleted."""
        return name.rpartition("/")[2] in self._coined and self._files.delete(
            self._child(name), True
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete only that subfolder when the ``with`` block exits."""
        name = self.coin_name("temporary-")
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove_own(name)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
