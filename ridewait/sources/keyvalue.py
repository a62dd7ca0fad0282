"""Key-value store for the front end: hashes of zone statistics and a pub/sub clock channel."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib import import_module
from typing import Any, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridewait.kernels.folder_client import HASHES_DIR, FolderClient
from ridewait.sources.folders import FileSystem

CLOCK_CHANNEL = "time"


@dataclass(frozen=True)
class KeyValueSink:
    """Writes records through ``redis-py``-compatible clients created by ``connect``.

    Writes run on the executors. Each key is updated in a single transaction, so readers never see
    a partial record and task retries are idempotent.
    """

    connect: Callable[[], Any]

    @classmethod
    def redis(cls, url: str) -> Self:
        """Create a Redis sink. Requires the optional ``redis`` package on every node."""
        return cls(partial(import_module("redis").from_url, url))

    @classmethod
    def folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a file-backed sink with one JSON file per key, readable by :func:`scan_hashes`."""
        fs = FileSystem(spark, folder)
        fs.make_folder(f"{folder}/{HASHES_DIR}")
        return cls(partial(FolderClient, fs.qualified(folder)))

    def write(self, records: DataFrame) -> None:
        """Overwrite the hash at each ``store_key``, deleting the key if ``fields`` is empty."""
        self._send(records, replace=True)

    def upsert(self, records: DataFrame) -> None:
        """Upsert the ``fields`` of each ``store_key`` and delete those listed in ``withdrawn``."""
        self._send(records, replace=False)

    def publish_clock(self, bucket: int) -> None:
        """Publish the stream's time bucket to the clock channel as a decimal string."""
        with self.connect() as client:
            client.publish(CLOCK_CHANNEL, str(bucket))

    def _send(self, records: DataFrame, replace: bool) -> None:
        connect = self.connect

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                for key, fields, fields_to_delete in rows:
                    transaction = client.pipeline()
                    if replace:
                        transaction.delete(key)
                    if fields:
                        transaction.hset(key, mapping=fields)
                    if fields_to_delete:
                        transaction.hdel(key, *fields_to_delete)
                    transaction.execute()

        deletes_col = "withdrawn" if "withdrawn" in records.columns else F.lit(None)
        records.select("store_key", "fields", deletes_col).foreachPartition(
            write_partition
        )


def scan_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``store_key`` and its ``fields`` from a :meth:`KeyValueSink.folder` store."""
    schema = "store_key string, fields map<string,string>"
    hashes = spark.read.json(f"{folder}/{HASHES_DIR}", schema, mode="FAILFAST")
    return hashes.where(F.size("fields") > 0)
