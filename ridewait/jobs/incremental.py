"""Tables updated incrementally, using only their stored state and each new load."""

import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.times import date_of
from ridewait.operators.profile import (
    PICKUP_COUNTS_SCHEMA,
    bucket_pickups,
    merge_pickup_counts,
    profile_from_tallies,
    count_pickups,
)
from ridewait.operators.rides import (
    RIDE_SUMMARY_SCHEMA,
    filter_pickups,
    merge_summaries,
    flatten_ride_summaries,
    summarise_rides,
)
from ridewait.schemas import PROFILE_SCHEMA
from ridewait.session import cached, materialize
from ridewait.sources.folders import FileSystem
from ridewait.sources.stores import PendingSnapshot, SnapshotStore, read_parquet


class IncrementalTable(ABC):
    """Base class for tables that merge loads idempotently.

    Applied load names are committed together with the tables. To recover from a failure during or
    between loads, resubmit all of them: those already applied are skipped.
    """

    tables: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = SnapshotStore(spark, folder, self.tables)

    def applied_loads(self) -> list[str]:
        """Return the names of the loads merged so far, oldest first."""
        return self.store.notes().get("loads", [])

    def apply(self, load_name: str, batch: DataFrame) -> None:
        """Merge ``batch`` unless ``load_name`` has already been applied."""
        applied = self.applied_loads()
        if load_name not in applied:
            with self.store.new_version() as snapshot:
                self._merge(batch, snapshot)
                snapshot.notes["loads"] = [*applied, load_name]

    @abstractmethod
    def _merge(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        """Write the next version of every table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the user-facing table."""


class IncrementalTypicalDay(IncrementalTable):
    """Exact typical-day profile of all loaded messages, backed by a bounded table of counts."""

    tables = {"tallies": PICKUP_COUNTS_SCHEMA, "profile": PROFILE_SCHEMA}

    def _merge(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        new_counts = count_pickups(bucket_pickups(filter_pickups(batch)))
        counts = snapshot.write(
            "tallies",
            merge_pickup_counts(self.store.read("tallies").unionByName(new_counts)),
        )
        snapshot.write("profile", profile_from_tallies(counts))

    def result(self) -> DataFrame:
        return self.store.read("profile")


class RollingTypicalDay(IncrementalTable):
    """Typical-day profile of the latest ``days`` days of pickups. Older dates are evicted."""

    tables = {
        "tallies": f"pickup_date date, {PICKUP_COUNTS_SCHEMA}",
        "profile": f"{PROFILE_SCHEMA}, first_date date, last_date date",
    }

    def __init__(self, spark: SparkSession, folder: str, days: int = 7) -> None:
        super().__init__(spark, folder)
        self._days = days

    def _merge(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        group_cols = ["pickup_date"]
        dated_pickups = batch.select(
            "ts", "zone", "wait_time", date_of("ts").alias("pickup_date")
        )
        with cached(dated_pickups) as pickups:
            batch_max_date = pickups.agg(F.max("pickup_date").cast("string")).first()[0]
            last_date = F.lit(snapshot.keep_greatest("last_date", batch_max_date)).cast(
                "date"
            )
            first_date = F.date_sub(last_date, self._days - 1)

            new_counts = count_pickups(bucket_pickups(pickups), group_cols)
            all_counts = self.store.read("tallies").unionByName(new_counts)
            window_counts = all_counts.where(F.col("pickup_date") >= first_date)
            counts = snapshot.write(
                "tallies", merge_pickup_counts(window_counts, group_cols)
            )
        date_range = {"first_date": first_date, "last_date": last_date}
        snapshot.write(
            "profile",
            profile_from_tallies(merge_pickup_counts(counts)).withColumns(date_range),
        )

    def result(self) -> DataFrame:
        return self.store.read("profile")


class RideTable(IncrementalTable):
    """Table with one row per ride, independent of the order in which messages are loaded.

    The table is unbounded, so updates are copy-on-write: a load rewrites only the files containing
    its rides. Files are range-partitioned by ride ID, and each version lists its active files.
    Replaced files are retained for readers of earlier versions.
    """

    tables = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._spark = spark
        self._rides = f"{folder}/rides"

    def files(self) -> list[str]:
        """Return the active file paths, relative to the ``rides`` subfolder."""
        return self.store.notes().get("files", [])

    def _merge(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        new_summaries = materialize(summarise_rides(batch))
        affected_files = self._files_holding(new_summaries)
        combined = self._read(affected_files).unionByName(new_summaries)
        write_id = uuid.uuid4().hex
        merge_summaries(combined.repartitionByRange("ride_id")).write.parquet(
            f"{self._rides}/{write_id}"
        )
        new_files = FileSystem(self._spark, self._rides).names(
            f"{self._rides}/{write_id}", "part-"
        )
        unchanged_files = sorted(set(self.files()) - set(affected_files))
        snapshot.notes["files"] = [
            *unchanged_files,
            *(f"{write_id}/{name}" for name in new_files),
        ]

    def _files_holding(self, rides: DataFrame) -> list[str]:
        path_by_name = {posixpath.basename(path): path for path in self.files()}
        if not path_by_name:
            return []
        stored_rides = self._read(self.files()).select("ride_id", "_metadata.file_name")
        in_range = F.col("ride_id").between(
            *rides.agg(F.min("ride_id"), F.max("ride_id")).first()
        )
        matched = stored_rides.where(in_range).join(rides, "ride_id", "left_semi")
        return [
            path_by_name[name]
            for (name,) in matched.select("file_name").distinct().collect()
        ]

    def _read(self, files: Sequence[str]) -> DataFrame:
        return read_parquet(
            self._spark,
            RIDE_SUMMARY_SCHEMA,
            [f"{self._rides}/{path}" for path in files],
        )

    def result(self) -> DataFrame:
        return flatten_ride_summaries(self._read(self.files()))
