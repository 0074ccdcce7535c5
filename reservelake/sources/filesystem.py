"""File system helpers for any storage location that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location`` that uses plain string paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._permission = getattr(
            spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._hadoop.mkdirs(self._path(path))

    def make_private_folder(self, path: str) -> None:
        """Create an owner-only directory. An existing directory keeps its permissions."""
        if not self.exists(path):
            self.make_folder(path.rpartition("/")[0])
            self._hadoop.mkdirs(self._path(path), self._permission("700"))

    def paths(self, pattern: str) -> list[str]:
        """Return the paths of the files and directories matching a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the files and directories matching a glob pattern."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def write_file(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique path for a hidden temporary directory in ``parent``; delete it on exit.

        Only this newly generated path is ever deleted.
        """
        temp_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)
