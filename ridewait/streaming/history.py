"""Streaming jobs that track the live view over time.

These jobs behave as if the view were snapshotted at the end of every second or minute of arrival
time, regardless of how many periods a micro-batch spans. A batch's last period is still *open*
(``unfinished`` in the metadata), since the next batch may add to it. Its view is derived from the
open rides alone and is treated as provisional.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import WAIT_TOLERANCE
from ridewait.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    floor_div,
    period_start,
    time_bucket,
    wrap_bucket,
)
from ridewait.operators.live import (
    compute_outgoing_zone_stats,
    live_zone_stats,
    build_snapshots_before,
)
from ridewait.operators.serving import build_current_record
from ridewait.primitives.spans import merge_intervals
from ridewait.schemas import CELL_KEYS, STAT_COLUMNS, ZONE_STATS_SCHEMA
from ridewait.session import cached, materialize_for_reuse, run_together
from ridewait.sources.keyvalue import KeyValueSink
from ridewait.sources.stores import PendingSnapshot
from ridewait.streaming.base import ARRIVAL_ORDER
from ridewait.streaming.rides import OpenRides

_SNAPSHOTS_SCHEMA = f"minute_start timestamp_ntz, {ZONE_STATS_SCHEMA}"
_STREAKS_SCHEMA = "zone int, first bigint, last bigint, worst_ratio double"


class _PeriodicView(OpenRides):
    """Tracks open rides and assigns each message to a ``period`` by arrival time."""

    period: ClassVar[int]

    def prepare(self, parsed: DataFrame) -> DataFrame:
        period = floor_div(F.col("arrival"), self.period * MICROS_PER_SECOND)
        time_cols = {"period": period, "time_bucket": time_bucket("ts")}
        return super().prepare(parsed).withColumns(time_cols).drop("ts")

    def advance(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        # Assign stored rides and late records delayed by a broker to the previous batch's open
        # period.
        period = F.greatest("period", F.lit(pending.notes.get("unfinished")))
        with cached(batch):
            batch_stats = batch.agg(
                F.max("period"), F.max("time_bucket"), F.count("*")
            ).first()
            max_period, pending.notes["clock"], pending.notes["messages"] = batch_stats
            open_period = pending.keep_greatest("unfinished", max_period)
            messages = self.with_open_rides(batch).withColumn("period", period)
            run_together(
                self.spark,
                lambda: self.write_open_rides(batch, pending),
                lambda: self.record(messages, pending, open_period or 0),
            )

    @abstractmethod
    def record(
        self, messages: DataFrame, pending: PendingSnapshot, open_period: int
    ) -> None:
        """Write the output for the open rides and new messages, which all have a ``period``."""

    def is_still_in(self, period: int) -> bool:
        """Return whether the previous batch also ended in ``period``, so no period has closed."""
        return self.state.notes().get("unfinished") == period

    def unfinished_view(self) -> DataFrame:
        """Return the provisional view of the open period."""
        period = F.lit(self.state.notes().get("unfinished")).cast("bigint")
        view = live_zone_stats(
            self.state.read("open_rides"), most_etas=self.most_open_rides()
        )
        return view.withColumn("period", period)


class ZoneHistory(_PeriodicView):
    """Appends a snapshot of the live view for each minute in which a message arrived."""

    period = MINUTE

    def record(
        self, messages: DataFrame, pending: PendingSnapshot, open_period: int
    ) -> None:
        if self.is_still_in(open_period):
            return
        snapshots = build_snapshots_before(messages, ARRIVAL_ORDER, open_period)
        self._table("history", _SNAPSHOTS_SCHEMA).append(
            pending.number, _format_snapshots(snapshots)
        )

    def result(self) -> DataFrame:
        finalized = self.committed(self._table("history", _SNAPSHOTS_SCHEMA))
        return finalized.unionByName(_format_snapshots(self.unfinished_view()))


def _format_snapshots(snapshots: DataFrame) -> DataFrame:
    minute_start = period_start(F.col("period"), MINUTE).alias("minute_start")
    return snapshots.select(minute_start, "zone", *STAT_COLUMNS)


class WorseStreaks(_PeriodicView):
    """Appends streaks of minutes in which a zone's live mean ETA exceeds its typical-day baseline.

    Only active streaks are kept in state, at most one per zone.
    """

    period = MINUTE
    tables = {**OpenRides.tables, "running": _STREAKS_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        profile: DataFrame,
        min_minutes: int = 3,
    ) -> None:
        super().__init__(spark, folder, grid)
        baseline = profile.select(*CELL_KEYS, F.col("avg_eta").alias("typical"))
        self._typical = self._keep("typical", baseline)
        self._min_minutes = min_minutes
        self._finished = self._table("streaks", _STREAKS_SCHEMA)

    def record(
        self, messages: DataFrame, pending: PendingSnapshot, open_period: int
    ) -> None:
        if self.is_still_in(open_period):
            pending.write("running", self.state.read("running"))
            return
        snapshots = build_snapshots_before(messages, ARRIVAL_ORDER, open_period)
        streaks = materialize_for_reuse(self._extended_by(snapshots))
        is_active = F.col("last") == open_period - 1
        self._finished.append(
            pending.number, streaks.where(~is_active & self._is_long_enough())
        )
        pending.write("running", streaks.where(is_active))

    def _is_long_enough(self) -> Column:
        return _minute_count() >= self._min_minutes

    def _extended_by(self, snapshots: DataFrame) -> DataFrame:
        ratio = (F.col("avg_eta") / F.col("typical")).alias("worst_ratio")
        minutes_above_baseline = (
            snapshots.withColumn(
                "time_bucket", wrap_bucket(F.col("period"), DAY // MINUTE)
            )
            .join(self._typical, list(CELL_KEYS))
            .where(F.col("avg_eta") - F.col("typical") > WAIT_TOLERANCE)
            .select(
                "zone",
                F.col("period").alias("first"),
                F.col("period").alias("last"),
                ratio,
            )
        )
        intervals = self.state.read("running").unionByName(minutes_above_baseline)
        return merge_intervals(
            intervals, ["zone"], 1, F.max("worst_ratio").alias("worst_ratio")
        )

    def result(self) -> DataFrame:
        latest_streaks = self._extended_by(self.unfinished_view()).where(
            self._is_long_enough()
        )
        return latest_streaks.unionByName(self.committed(self._finished)).select(
            "zone",
            *(
                period_start(F.col(bound), MINUTE).alias(f"{bound}_minute")
                for bound in ("first", "last")
            ),
            _minute_count().alias("minute_count"),
            "worst_ratio",
        )


def _minute_count() -> Column:
    return (F.col("last") - F.col("first") + 1).cast("int")


class LastKnownZones(_PeriodicView):
    """Upserts zone statistics every second. An emptied zone keeps its last values, marked stale.

    Each zone's last finalized entry is stored alongside its provisional one, as a fallback if the
    zone empties within the open second. If a ``sink`` is given, entries are also upserted into its
    ``current`` key, and each batch's maximum time bucket is published.
    """

    period = SECOND
    tables = {
        **OpenRides.tables,
        "entries": f"{ZONE_STATS_SCHEMA}, period bigint, provisional boolean",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        sink: KeyValueSink | None = None,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._sink = sink

    def record(
        self, messages: DataFrame, pending: PendingSnapshot, open_period: int
    ) -> None:
        max_distinct_etas = pending.notes["messages"] + self.most_open_rides()
        upserts = compute_outgoing_zone_stats(
            messages, ARRIVAL_ORDER, open_period, max_distinct_etas
        ).withColumn("provisional", F.col("period") == open_period)
        entries = (
            self.state.read("entries")
            .where(~F.col("provisional"))
            .unionByName(upserts)
            .groupBy("zone", "provisional")
            .agg(F.max(F.struct("period", *STAT_COLUMNS)).alias("entry"))
        )
        stored_entries = pending.write(
            "entries", entries.select("zone", "provisional", "entry.*")
        )
        if self._sink and pending.notes["clock"] is not None:
            self._sink.upsert(self._changes(stored_entries))
            self._sink.publish_clock(pending.notes["clock"])

    def _changes(self, entries: DataFrame) -> DataFrame:
        """Build the upsert record, deleting zones whose only, provisional entry was retracted."""
        removed_entries = self.state.read("entries").join(entries, "zone", "left_anti")
        zones_to_delete = removed_entries.agg(
            F.collect_set(F.col("zone").cast("string"))
        ).scalar()
        return build_current_record(_get_latest_per_zone(entries)).withColumn(
            "withdrawn", zones_to_delete
        )

    def result(self) -> DataFrame:
        return _get_latest_per_zone(self.state.read("entries")).select(
            "zone",
            *STAT_COLUMNS,
            period_start(F.col("period"), SECOND).alias("written_at"),
            (~F.col("provisional")).alias("stale"),
        )


def _get_latest_per_zone(entries: DataFrame) -> DataFrame:
    latest_entry = F.max(F.struct("period", "provisional", *STAT_COLUMNS)).alias(
        "entry"
    )
    return entries.groupBy("zone").agg(latest_entry).select("zone", "entry.*")
