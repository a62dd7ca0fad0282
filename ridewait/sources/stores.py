"""Versioned Parquet tables with atomic commits.

Data is never overwritten, so a failure at any point leaves the previous state readable, and a job
that versions its commits by micro-batch ID can detect that a retried batch is already committed.
Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridewait.session import empty_dataframe
from ridewait.sources.folders import FileSystem, atomic_output

_VERSION_PREFIX = "version="
_BATCH_PREFIX = "batch="
_PARTITION_PREFIX = "part="
_METADATA_FILE = "_notes.json"
VERSIONS_KEPT = 10


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def _latest_dir_number(
    fs: FileSystem, folder: str, prefix: str, below: float = inf
) -> int:
    numbers = (int(name.removeprefix(prefix)) for name in fs.names(folder, prefix))
    return max((number for number in numbers if number < below), default=-1)


_parse_schema = cache(StructType.fromDDL)


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return df.to(_parse_schema(schema))


@dataclass
class PendingSnapshot:
    """An uncommitted version. Its ``notes`` metadata is carried forward and saved on commit."""

    spark: SparkSession
    schemas: Mapping[str, str]
    folder: str
    number: int
    notes: dict

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        _conform_to_schema(df, self.schemas[table]).write.parquet(
            f"{self.folder}/{table}"
        )
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read a table of this snapshot. The result is valid only while the snapshot is pending."""
        return self.spark.read.schema(self.schemas[table]).parquet(
            f"{self.folder}/{table}"
        )

    def size(self, table: str) -> int:
        """Return a table's size in bytes, which bounds its cardinality without a Spark job."""
        return FileSystem(self.spark, self.folder).size(f"{self.folder}/{table}")

    def keep_greatest[T](self, key: str, value: T | None) -> T | None:
        """Update and return the running maximum in ``notes[key]``, ignoring None."""
        non_null = (
            candidate
            for candidate in (self.notes.get(key), value)
            if candidate is not None
        )
        self.notes[key] = max(non_null, default=None)
        return self.notes[key]


class SnapshotStore:
    """A set of tables replaced atomically, stored as ``<root>/version=<n>/<table>``.

    Each instance retains the last ``VERSIONS_KEPT`` versions it wrote, so in-flight reads can
    finish. Versions from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._root = root
        self._schemas = schemas
        self._files = FileSystem(spark, root)
        self._being_replaced: int | None = None

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        if self._being_replaced is not None:
            return self._being_replaced
        return _latest_dir_number(self._files, self._root, _VERSION_PREFIX)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest version. The result is empty if either is missing."""
        path = f"{self._folder(self.version())}/{table}"
        paths = [path] if self._files.exists(path) else []
        return read_parquet(self._spark, self._schemas[table], paths)

    def size(self, table: str) -> int:
        """Return a table's size in bytes in the latest version. See :meth:`PendingSnapshot.size`."""
        path = f"{self._folder(self.version())}/{table}"
        return self._files.size(path) if self._files.exists(path) else 0

    def notes(self) -> dict:
        """Return the JSON metadata stored with the latest version."""
        version = self.version()
        if version < 0:
            return {}
        return json.loads(
            self._files.read_text(f"{self._folder(version)}/{_METADATA_FILE}")
        )

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot for ``version`` (default: the next) and commit it on success.

        There are no concurrent writers, so the store directory is listed only once.
        """
        self._being_replaced = self.version()
        version = self._being_replaced + 1 if version is None else version
        try:
            with self._files.all_or_nothing(self._folder(version)) as folder:
                pending = PendingSnapshot(
                    self._spark, self._schemas, folder, version, self.notes()
                )
                yield pending
                self._files.write_text(
                    f"{folder}/{_METADATA_FILE}", json.dumps(pending.notes)
                )
        finally:
            self._being_replaced = None
        self._files.keep_last_written(VERSIONS_KEPT)

    def _folder(self, version: int) -> str:
        return f"{self._root}/{_VERSION_PREFIX}{version}"


class AppendTable:
    """An append-only Parquet table partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._files = FileSystem(spark, root)

    def next_batch(self) -> int:
        """Return the ID following that of the latest committed batch."""
        return _latest_dir_number(self._files, self._root, _BATCH_PREFIX) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, e.g. when it is retried after a crash."""
        return self._files.exists(self._folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        if not self.has(batch_id):
            with atomic_output(self._spark, self._folder(batch_id)) as folder:
                _conform_to_schema(df, self._schema).write.parquet(folder)
        return read_parquet(self._spark, self._schema, [self._folder(batch_id)])

    def read_batches(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        paths = [self._root] if self._files.exists(self._root) else []
        return read_parquet(self._spark, f"{self._schema}, batch bigint", paths)

    def read(self) -> DataFrame:
        """Read all rows, without the ``batch`` partition column."""
        return self.read_batches().drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/{_BATCH_PREFIX}{batch_id}"


class PartitionedTable:
    """A table with independently versioned partitions, at ``<root>/part=<p>/version=<batch>``.

    A batch reads one directory per affected partition, regardless of how many batches preceded it.
    Partitions are committed individually, so each must be consistent on its own. A partition's
    previous version is retained because a retried batch reads it again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._files = FileSystem(spark, root)
        self._writers: dict[str, FileSystem] = defaultdict(
            lambda: FileSystem(spark, root)
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self._read(self._files.names(self._root, _PARTITION_PREFIX), inf)

    def read_before(self, batch_id: int, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions at their latest versions before ``batch_id``."""
        return self._read(
            (f"{_PARTITION_PREFIX}{partition}" for partition in partitions), batch_id
        )

    def rewrite(self, batch_id: int, df: DataFrame) -> None:
        """Replace each ``part`` partition in ``df``, skipping any this batch already committed."""
        rebalanced = _conform_to_schema(df, f"{self._schema}, part bigint").hint(
            "rebalance", "part"
        )
        with self._files.temporary_folder(self._root) as staging:
            rebalanced.write.partitionBy("part").parquet(f"{staging}/parts")
            for name in self._files.names(f"{staging}/parts", _PARTITION_PREFIX):
                target, writer = (
                    f"{self._root}/{name}/{_VERSION_PREFIX}{batch_id}",
                    self._writers[name],
                )
                if not writer.exists(target):
                    writer.commit(f"{staging}/parts/{name}", target)
                    writer.keep_last_written(VERSIONS_KEPT)

    def _read(self, partition_names: Iterable[str], below: float) -> DataFrame:
        folders = (f"{self._root}/{name}" for name in partition_names)
        latest = {
            folder: _latest_dir_number(self._files, folder, _VERSION_PREFIX, below)
            for folder in folders
        }
        paths = [
            f"{folder}/{_VERSION_PREFIX}{version}"
            for folder, version in latest.items()
            if version >= 0
        ]
        return read_parquet(self._spark, self._schema, paths)
