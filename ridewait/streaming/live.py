"""Live view jobs: per-zone count, mean and p90 of the remaining wait, updated every batch."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import PICKUP, WAIT_TOLERANCE, is_type
from ridewait.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    validate_period,
    epoch_seconds,
    time_bucket,
)
from ridewait.jobs.profile import ProfileStore
from ridewait.operators.live import (
    compare_to_typical,
    live_zone_stats,
    profile_at_clock,
    approx_zone_stats,
)
from ridewait.operators.parsing import filter_accepted, is_rejected
from ridewait.operators.serving import (
    RECORD_SCHEMA,
    build_current_record,
    explode_record_stats,
)
from ridewait.schemas import ZONE_STATS_SCHEMA
from ridewait.session import cached, run_together
from ridewait.sources.keyvalue import CLOCK_CHANNEL, KeyValueSink
from ridewait.sources.stores import PendingSnapshot
from ridewait.streaming.base import MESSAGE_COLUMNS, QUARANTINE_SCHEMA, SnapshotJob
from ridewait.streaming.rides import OpenRides

_CLOCK_SCHEMA = "batch_id bigint, time_bucket int"
_COMPARISON_SCHEMA = (
    "zone int, time_bucket int, live_count bigint, live_avg_eta double, live_p90_eta double, "
    "typical_count bigint, typical_avg_eta double, typical_p90_eta double, avg_delta double, "
    "verdict string"
)


class LiveZones(OpenRides):
    """Stores the live view as the serving record ``current`` and publishes the stream clock.

    The record is fully overwritten, so zones with no open rides drop out. The clock is each batch's
    maximum time bucket, appended to the JSON table ``time``. Both are also sent to ``sink``, if
    provided. Rejected records are written to ``quarantine``.
    """

    message_types = None
    tables = {**OpenRides.tables, "current": RECORD_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        period: int = MINUTE,
        exact: bool = True,
        sink: KeyValueSink | None = None,
    ) -> None:
        super().__init__(spark, folder, grid)
        self.period = validate_period(period)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)
        self._exact = exact
        self._sink = sink
        self._clock_folder = f"{folder}/{CLOCK_CHANNEL}"
        self._files.make_folder(self._clock_folder)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        payload = F.when(is_rejected(), F.col("payload")).alias("payload")
        return parsed.select(*MESSAGE_COLUMNS, "reason", payload)

    def advance(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        with cached(batch):
            # Populate the cache first; otherwise each concurrent action would parse the batch.
            has_rejects = self._note_times_and_rejects(batch, snapshot)
            writes = [lambda: self._write_view(filter_accepted(batch), snapshot)]
            if has_rejects:
                rejects = batch.where(is_rejected())
                writes.append(lambda: self.quarantine.append(snapshot.number, rejects))
            run_together(self.spark, *writes)
        if snapshot.notes["clock"] is not None:
            self._announce(snapshot)

    def _write_view(self, messages: DataFrame, snapshot: PendingSnapshot) -> None:
        rides = self.write_open_rides(messages, snapshot)
        if self._exact:
            zone_stats = live_zone_stats(rides, most_etas=snapshot.size("open_rides"))
        else:
            zone_stats = approx_zone_stats(rides)
        snapshot.write("current", build_current_record(zone_stats))

    def _note_times_and_rejects(
        self, batch: DataFrame, snapshot: PendingSnapshot
    ) -> bool:
        """Record the batch's clock and max event time; return whether it has rejected records."""
        snapshot.notes["clock"], max_event_time, has_rejects = batch.agg(
            *self._batch_facts
        ).first()
        snapshot.keep_greatest("newest", max_event_time)
        return bool(has_rejects)

    @cached_property
    def _batch_facts(self) -> list[Column]:
        ts = F.when(F.isnull("reason"), F.col("ts"))
        clock = F.max(time_bucket(ts, self.period))
        max_event_time = F.max(epoch_seconds(ts))
        return [clock, max_event_time, F.bool_or(is_rejected())]

    def _announce(self, snapshot: PendingSnapshot) -> None:
        """Publish the clock and serving record before the batch commits, so failures are retried."""
        clock = snapshot.notes["clock"]
        target = f"{self._clock_folder}/{snapshot.number}.json"
        if not self._files.exists(target):
            row = {"batch_id": snapshot.number, "time_bucket": clock}
            with self._files.all_or_nothing(target) as path:
                self._files.write_text(path, json.dumps(row))
        if self._sink:
            self._sink.write(snapshot.read("current"))
            self._sink.publish_clock(clock)

    def clock_values(self) -> DataFrame:
        """Return the ``batch_id`` and ``time_bucket`` of every batch with a valid message."""
        return self.spark.read.schema(_CLOCK_SCHEMA).json(self._clock_folder)

    def record(self) -> DataFrame:
        """Return the stored serving record."""
        return self.state.read("current")

    def result(self) -> DataFrame:
        return explode_record_stats(self.record())


class NowVsTypical(LiveZones):
    """Also compares the live view with the typical-day profile at the latest event time seen.

    Each batch looks up the store's latest version, so rebuilding the profile needs no restart.
    """

    tables = {**LiveZones.tables, "comparison": _COMPARISON_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        typical: ProfileStore,
        tolerance: float = WAIT_TOLERANCE,
        sink: KeyValueSink | None = None,
    ) -> None:
        if not typical.exists():
            raise FileNotFoundError(f"no typical day is stored in {typical.folder}")
        super().__init__(spark, folder, grid, period=typical.period, sink=sink)
        self._typical = typical
        self._tolerance = tolerance
        self._looked_up: dict[tuple[int, int], DataFrame] = {}

    def advance(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        super().advance(batch, snapshot)
        bucket = (snapshot.notes["newest"] or 0) % DAY // self.period
        live = explode_record_stats(snapshot.read("current"))
        cells = self._typical_cells(bucket)
        snapshot.write(
            "comparison", compare_to_typical(live, cells, bucket, self._tolerance)
        )

    def _typical_cells(self, bucket: int) -> DataFrame:
        """Return at most one profile cell per zone, cached until the bucket or version changes."""
        cache_key = (self._typical.version(), bucket)
        if cache_key not in self._looked_up:
            cells = profile_at_clock(self._typical.profile(), bucket)
            local_cells = self.spark.createDataFrame(cells.toArrow(), cells.schema)
            self._looked_up = {
                cache_key: local_cells.withColumn("time_bucket", F.lit(bucket))
            }
        return self._looked_up[cache_key]

    def result(self) -> DataFrame:
        return self.state.read("comparison")


class ExpiringLiveZones(SnapshotJob):
    """Maintains a live view over the messages sent in the last ``max_age`` seconds.

    Inactive rides are evicted from the view and the state. A late update that arrives after the
    pickup does not reopen the ride.
    """

    # The arrival times of rejected records also advance the clock.
    message_types = None
    tables = {
        "recent": (
            "ride_id bigint, is_pickup boolean, ts timestamp_ntz, record_no bigint, zone int, "
            "wait_time double"
        ),
        "view": ZONE_STATS_SCHEMA,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        max_age: int = 300,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._max_age = max_age

    def prepare(self, parsed: DataFrame) -> DataFrame:
        return parsed.select(
            *MESSAGE_COLUMNS, "reason", is_type(PICKUP).alias("is_pickup")
        )

    def advance(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        with cached(batch):
            last_arrival = snapshot.keep_greatest(
                "arrival", batch.agg(F.max("arrival")).first()[0]
            )
            now = (last_arrival or 0) // MICROS_PER_SECOND
            recent = snapshot.write(
                "recent", self._recent_messages(filter_accepted(batch), now)
            )

        sort_key = F.struct("ts", "record_no")
        rides = recent.groupBy("ride_id").agg(
            F.bool_or("is_pickup").alias("picked_up"),
            F.max_by("zone", F.when(F.isnotnull("zone"), sort_key)).alias("zone"),
            F.max_by("wait_time", sort_key).alias("eta"),
        )
        open_rides = rides.where(~F.col("picked_up"))
        snapshot.write(
            "view", live_zone_stats(open_rides, most_etas=snapshot.size("recent"))
        )

    def _recent_messages(self, messages: DataFrame, now: int) -> DataFrame:
        """Keep each ride's latest unexpired message of each kind; older ones would expire first."""
        stored = self.state.read("recent")
        return (
            stored.union(messages.select(*stored.columns))
            .where(epoch_seconds("ts") > now - self._max_age)
            .groupBy("ride_id", "is_pickup", F.isnull("zone"))
            .agg(
                F.max(F.struct("ts", "record_no", "zone", "wait_time")).alias("message")
            )
            .select("ride_id", "is_pickup", "message.*")
        )

    def result(self) -> DataFrame:
        return self.state.read("view")
