"""Directory and small-file operations on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: list[str] = []

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, folder: str, prefix: str) -> list[str]:
        """List sorted names in ``folder`` that start with ``prefix``; empty if it is missing."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``, recursively."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, which must not exist."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, which must not exist."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    @contextmanager
    def all_or_nothing(self, target: str) -> Iterator[str]:
        """Yield a staging path that is renamed to ``target`` if the ``with`` block succeeds.

        Readers never see partial output, and an existing ``target`` is never overwritten.
        Like Spark's streaming checkpoints, this requires a file system with atomic renames.
        """
        if self.exists(target):
            raise FileExistsError(target)
        # Spark's readers skip names that begin with an underscore.
        staging_path = posixpath.join(
            posixpath.dirname(target.rstrip("/")), f"_{uuid.uuid4().hex}"
        )
        yield staging_path
        self.commit(staging_path, target)

    def commit(self, staging_path: str, target: str) -> None:
        """Move staged output to ``target`` and record it as committed."""
        self.move(staging_path, target)
        self._written.append(target)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory in ``parent`` and delete it when the ``with`` block ends."""
        temp_dir = posixpath.join(parent, f"_{uuid.uuid4().hex}")
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def keep_last_written(self, count: int) -> None:
        """Delete all but the latest ``count`` outputs committed by this instance."""
        while len(self._written) > count:
            self._system.delete(self._path(self._written.pop(0)), True)


def atomic_output(spark: SparkSession, target: str) -> AbstractContextManager[str]:
    """Write a job's single output directory atomically via :meth:`FileSystem.all_or_nothing`."""
    return FileSystem(spark, target).all_or_nothing(target)
