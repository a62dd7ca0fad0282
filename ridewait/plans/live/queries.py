"""Queries that replay the topic in arrival order and return a streaming job's final output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.messages import TYPE_NAMES
from ridewait.functions.times import timestamp_ntz_literal
from ridewait.jobs.profile import ProfileStore, profile_json_archive, profile_logs
from ridewait.operators import live
from ridewait.operators.parsing import (
    extract_log_messages,
    extract_log_pickups,
    filter_valid_messages,
    with_zone,
)
from ridewait.operators.profile import typical_day
from ridewait.operators.reconciliation import reconcile_live_view
from ridewait.operators.serving import decode_record_fields, explode_record_fields
from ridewait.plans import inputs
from ridewait.primitives.ordered import sample_range_bounds
from ridewait.session import new_workspace_path
from ridewait.sources.keyvalue import KeyValueSink, scan_hashes
from ridewait.sources.tables import read_table
from ridewait.streaming.handover import BootstrappedLiveView
from ridewait.streaming.history import LastKnownZones, WorseStreaks, ZoneHistory
from ridewait.streaming.landing import Deduplicator, HourlyArchiver
from ridewait.streaming.live import ExpiringLiveZones, LiveZones, NowVsTypical
from ridewait.streaming.promises import OverdueAlerts, RequestPickupMatcher, SlowPickups
from ridewait.streaming.rehearsal import simulate_day
from ridewait.streaming.replay import NUM_REPLAY_BATCHES, replay, replay_in_batches
from ridewait.streaming.rides import OpenRides, RideStateChanges
from ridewait.streaming.windows import (
    DeliveryLag,
    DemandWindows,
    RequestBursts,
    StreamClock,
)


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def live_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live view: count, mean and p90 of remaining wait per zone with an open ride."""
    return replay(
        LiveZones(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored live view as the key, field and value strings read by the front end."""
    job = LiveZones(spark, new_workspace_path(spark))
    replay(job, _read_topic_records(spark, data_dir))
    return explode_record_fields(job.record())


def etas_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-zone ETA distribution of open rides that underlies the live view."""
    rides = replay(
        OpenRides(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )
    return live.etas_by_zone(rides)


def live_zone_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live view with a sketch-based p90, which is cheaper for high-volume zones."""
    job = LiveZones(spark, new_workspace_path(spark), exact=False)
    return replay(job, _read_topic_records(spark, data_dir)).drop("store_key")


def live_zone_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live view, expiring rides after five minutes of inactivity."""
    return replay(
        ExpiringLiveZones(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def live_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the live view at the end of every minute, to chart what operators saw."""
    return replay(
        ZoneHistory(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def now_vs_typical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's current waits with the raw logs' baseline for the same minute."""
    store = ProfileStore(spark, new_workspace_path(spark))
    store.replace(
        typical_day(
            with_zone(extract_log_pickups(read_table(spark, data_dir, "log_lines")))
        )
    )
    job = NowVsTypical(spark, new_workspace_path(spark), typical=store)
    return replay(job, _read_topic_records(spark, data_dir))


def current_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each zone's latest statistics and write time; zones with no open rides go stale."""
    return replay(
        LastKnownZones(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def serving_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving store after upserts from the archive, a log rerun and the stream."""
    work_dir = new_workspace_path(spark)
    sink = KeyValueSink.folder(spark, f"{work_dir}/served")
    profile_store = ProfileStore(spark, f"{work_dir}/typical", merging=True, sink=sink)
    profile_json_archive(
        spark, inputs.stage_text_files(spark, data_dir, "archive_lines"), profile_store
    )
    profile_logs(
        spark, inputs.stage_text_files(spark, data_dir, "log_lines"), profile_store
    )
    replay(
        LastKnownZones(spark, f"{work_dir}/live", sink=sink),
        _read_topic_records(spark, data_dir),
    )
    return decode_record_fields(scan_hashes(spark, f"{work_dir}/served"))


def live_start_from_log(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: datetime = datetime(2013, 1, 22, 0, 5),
) -> DataFrame:
    """Return the live view bootstrapped from the log at ``cutoff_ts`` and after streaming the rest."""
    bootstrap_log = messages = read_table(spark, data_dir, "ride_messages")
    after_cutoff = filter_valid_messages(messages).where(
        F.col("ts") > timestamp_ntz_literal(cutoff_ts)
    )
    if (cutoff_seq := after_cutoff.agg(F.min("seq")).first()[0]) is not None:
        bootstrap_log = messages.where(F.col("seq") < cutoff_seq)
    (batch_bounds,) = sample_range_bounds(after_cutoff, ["seq"], NUM_REPLAY_BATCHES)
    job = BootstrappedLiveView(spark, new_workspace_path(spark), log=bootstrap_log)
    return replay_in_batches(
        job, messages, [F.col("seq") >= bound for bound in batch_bounds]
    )


def live_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each minute's live view with later pickups to find misses and false positives."""
    records = inputs.read_raw_table(spark, data_dir, "topic_records")
    return reconcile_live_view(
        with_zone(extract_log_messages(records, list(TYPE_NAMES), "payload"))
    )


def open_rides_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2013, 1, 29, 23, 55),
) -> DataFrame:
    """Return the final open rides from a job that is stopped at ``stop_at`` and restarted."""
    job = OpenRides(spark, new_workspace_path(spark))
    return replay(job, _read_topic_records(spark, data_dir), [stop_at], restart=True)


def ride_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of open rides: every open, zone change and close event."""
    return replay(
        RideStateChanges(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def archive_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's messages over several periodic runs, partitioned by event-time hour."""
    job = HourlyArchiver(spark, new_workspace_path(spark))
    return replay(job, _read_topic_records(spark, data_dir), restart=True)


def replay_day_end_to_end(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2013, 1, 7, 23, 55)
) -> DataFrame:
    """Replay a day of trips end to end and return the live view at ``until`` with its baseline."""
    return simulate_day(
        read_table(spark, data_dir, "taxi_trips"), until, new_workspace_path(spark)
    )


def stream_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream clock: the maximum message time bucket per second of arrival time."""
    return replay(
        StreamClock(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate messages caused by producer retries."""
    return replay(
        Deduplicator(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic health: record count, reject count and delivery lag per shard and minute."""
    return replay(
        DeliveryLag(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, pickups and completed waits per zone over 15-minute sliding windows."""
    return replay(
        DemandWindows(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each ride that falls more than a minute behind its initial ETA."""
    return replay(
        OverdueAlerts(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand bursts by sessionizing each zone's requests with a two-minute maximum gap."""
    return replay(
        RequestBursts(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_request_pickup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to its pickup within one hour, to compare quoted and actual waits."""
    return replay(
        RequestPickupMatcher(spark, new_workspace_path(spark)),
        _read_topic_records(spark, data_dir),
    )


def stream_slow_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each live pickup against the stored log's waits for the same zone and hour of day."""
    job = SlowPickups(
        spark, new_workspace_path(spark), history=inputs.rides(spark, data_dir)
    )
    return replay(job, _read_topic_records(spark, data_dir))


def stream_worse_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more minutes with live waits above the stored log's typical day."""
    profile = typical_day(inputs.pickups(spark, data_dir))
    job = WorseStreaks(spark, new_workspace_path(spark), profile=profile)
    return replay(job, _read_topic_records(spark, data_dir))
