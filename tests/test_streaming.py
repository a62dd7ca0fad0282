"""Tests for streaming jobs across batch boundaries, crashes and restarts."""

import json
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridewait.functions.times import timestamp_ntz_literal
from ridewait.jobs.profile import ProfileStore
from ridewait.models.eta_correction import fit_eta_model
from ridewait.operators.parsing import extract_log_pickups, with_zone
from ridewait.operators.profile import typical_day
from ridewait.operators.rides import open_rides_as_of
from ridewait.operators.serving import explode_record_fields
from ridewait.plans import inputs
from ridewait.plans.forecasts.queries import eta_correction_model
from ridewait.plans.live.queries import current_store_upsert, live_zone_history
from ridewait.schemas import MESSAGES_SCHEMA
from ridewait.sources.keyvalue import KeyValueSink
from ridewait.sources.tables import read_table
from ridewait.sources.topic import from_kafka, kafka_options, stream_records
from ridewait.streaming.handover import BootstrappedLiveView
from ridewait.streaming.history import LastKnownZones, WorseStreaks, ZoneHistory
from ridewait.streaming.landing import Deduplicator, HourlyArchiver, MessageTable
from ridewait.streaming.live import ExpiringLiveZones, LiveZones, NowVsTypical
from ridewait.streaming.promises import (
    EtaCorrector,
    OverdueAlerts,
    RequestPickupMatcher,
    SlowPickups,
)
from ridewait.streaming.rides import OpenRides, RideStateChanges
from ridewait.streaming.windows import (
    DeliveryLag,
    DemandWindows,
    RequestBursts,
    StreamClock,
)
from tests.compare import (
    assert_matches_definition,
    assert_same_table,
    to_sorted_tuples,
    run_sql,
)
from tests.crashes import crash_before_moving_to
from tests.rough_data import TOPIC_START
from tests.samples import MIDTOWN, INVALID_LOCATION, UPTOWN, parse_ts, table
from tests.topics import Topic, message

# Query name -> (job class, commit before which a crash is injected).
STATEFUL_JOBS = {
    "archive_hourly_job": (HourlyArchiver, "archive_hour=23"),
    "current_store_upsert": (LastKnownZones, "version="),
    "eta_correction_model": (EtaCorrector, "batch="),
    "live_zone_expiring": (ExpiringLiveZones, "version="),
    "live_zone_history": (ZoneHistory, "version="),
    "live_zone_job": (LiveZones, "version="),
    "now_vs_typical_job": (NowVsTypical, "state/version="),
    "open_rides_restart": (OpenRides, "version="),
    "ride_state_changes": (RideStateChanges, "version="),
    "stream_clock": (StreamClock, "batch="),
    "stream_dedupe": (Deduplicator, "batch="),
    "stream_delivery_lag": (DeliveryLag, "batch="),
    "stream_demand_windows": (DemandWindows, "batch="),
    "stream_messages": (MessageTable, "batch="),
    "stream_overdue_alerts": (OverdueAlerts, "rides/part="),
    "stream_request_bursts": (RequestBursts, "part=15734"),
    "stream_request_pickup_match": (RequestPickupMatcher, "matches/"),
    "stream_slow_pickups": (SlowPickups, "batch="),
    "stream_worse_streaks": (WorseStreaks, "state/version="),
}


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


@pytest.fixture
def new_job(spark, data_dirs, tmp_path):
    """Return a factory that creates a new job for a query, always in the same directory."""
    rough_dir = data_dirs["rough"]

    def get_typical_kwargs():
        store = ProfileStore(spark, f"{tmp_path}/typical")
        if not store.exists():
            lines = read_table(spark, rough_dir, "log_lines")
            store.replace(typical_day(with_zone(extract_log_pickups(lines))))
        return {"typical": store}

    static_inputs = {
        EtaCorrector: lambda: {
            "model": fit_eta_model(inputs.messages(spark, rough_dir))
        },
        NowVsTypical: get_typical_kwargs,
        SlowPickups: lambda: {"history": inputs.rides(spark, rough_dir)},
        WorseStreaks: lambda: {
            "profile": typical_day(inputs.pickups(spark, rough_dir))
        },
    }

    def create_job(name):
        job_class, _ = STATEFUL_JOBS[name]
        return job_class(
            spark, f"{tmp_path}/job", **static_inputs.get(job_class, dict)()
        )

    return create_job


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_results_are_correct_after_mid_second_splits_crashes_and_retries(
    spark, data_dirs, topic, new_job, name
):
    rough_dir = data_dirs["rough"]
    records = read_table(spark, rough_dir, "topic_records")
    arrived_at = F.col("arrived_at")
    first_cutoff, second_cutoff = (
        timestamp_ntz_literal(TOPIC_START + timedelta(minutes=m, seconds=1.1))
        for m in (6, 16)
    )

    topic.add(records.where(arrived_at < first_cutoff))
    topic.feed(new_job(name))
    topic.add(
        records.where((arrived_at >= first_cutoff) & (arrived_at < second_cutoff))
    )
    with crash_before_moving_to(STATEFUL_JOBS[name][1]):
        topic.feed(new_job(name))
    topic.feed(new_job(name))
    topic.forget_commit(1)
    topic.add(records.where(arrived_at >= second_cutoff))
    result = topic.feed(new_job(name))
    if name == "eta_correction_model":
        assert_same_table(result, eta_correction_model(spark, rough_dir).toArrow())
    else:
        assert_matches_definition(result, name, rough_dir)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_handles_first_batch_without_valid_messages(topic, new_job, name):
    topic.send(None)
    assert topic.feed(new_job(name)).count() == (name == "stream_delivery_lag")


def test_store_and_history_match_per_second_snapshots(spark, data_dirs):
    sql = "SELECT *, date_trunc('second', arrived_at) AS tick FROM topic_messages"
    messages = (
        run_sql(data_dirs["rough"], sql).sort_values("arrival").fillna({"zone": -1})
    )
    open_rides = {}
    latest_by_zone = {}
    views_by_minute = {}
    for tick, arrivals in messages.groupby("tick"):
        for arrival in arrivals.itertuples():
            known_zone, _ = open_rides.pop(arrival.ride_id, (-1, None))
            if arrival.msg_type != "PKP":
                zone = known_zone if arrival.zone < 0 else arrival.zone
                open_rides[arrival.ride_id] = zone, arrival.wait_time
        views_by_minute[tick.floor("min")] = view = {}
        for zone in sorted({zone for zone, _ in open_rides.values()} - {-1}):
            etas = [eta for ride_zone, eta in open_rides.values() if ride_zone == zone]
            view[zone] = len(etas), *map(
                pytest.approx, (np.mean(etas), np.quantile(etas, 0.9))
            )
            latest_by_zone[zone] = *view[zone], tick

    assert to_sorted_tuples(current_store_upsert(spark, data_dirs["rough"])) == [
        (zone, *latest_by_zone[zone], latest_by_zone[zone][-1] < tick)
        for zone in sorted(latest_by_zone)
    ]
    assert to_sorted_tuples(live_zone_history(spark, data_dirs["rough"])) == [
        (minute, zone, *stats)
        for minute, view in views_by_minute.items()
        for zone, stats in view.items()
    ]


def test_live_view_updates_after_each_batch(topic, new_job):
    job = new_job("live_zone_job")
    topic.send(message(1, "REQ", MIDTOWN, 300), message(2, "REQ", MIDTOWN, 4))
    topic.send(message(3, "REQ", UPTOWN, 3), message(4, "REQ", INVALID_LOCATION, 200))
    view = to_sorted_tuples(topic.feed(job).drop("store_key"))
    np.testing.assert_allclose(view, [(211, 1, 3, 3), (267, 2, 152, 270.4)])

    topic.send(
        message(1, "ETA", INVALID_LOCATION, 298), message(4, "ETA", MIDTOWN, 198)
    )
    topic.send(message(2, "PKP", MIDTOWN, 4), message(3, "PKP", UPTOWN, 3))
    np.testing.assert_allclose(
        to_sorted_tuples(topic.feed(job).drop("store_key")), [(267, 2, 248, 288)]
    )
    assert to_sorted_tuples(job.state.read("open_rides").select("ride_id")) == [
        (1,),
        (4,),
    ]

    topic.send(message(3, "ETA", UPTOWN, 1))
    topic.feed(job)
    assert to_sorted_tuples(explode_record_fields(job.state.read("current"))) == [
        ("current", "211", "1,1.0,1.0"),
        ("current", "267", "2,248.0,288.0"),
    ]


def test_batch_without_valid_messages_preserves_view_and_emits_no_clock_value(
    topic, new_job
):
    job = new_job("live_zone_job")
    topic.send(
        message(1, "REQ", MIDTOWN, 5, "23:59:59"),
        message(2, "PKP", INVALID_LOCATION, 5, "00:00:01"),
    )
    view_before = to_sorted_tuples(topic.feed(job))
    # These malformed payloads are synthetic.
    topic.send("7\n", None)
    assert to_sorted_tuples(topic.feed(job)) == view_before
    assert to_sorted_tuples(job.quarantine.read()) == [
        (2, "7\n", "fields"),
        (3, None, "fields"),
    ]
    topic.send(message(1, "ETA", MIDTOWN, 5, "00:02:00"))
    topic.feed(job)
    assert to_sorted_tuples(job.clock_values()) == [(0, 1439), (2, 2)]


@pytest.mark.parametrize(
    ("name", "rows_per_shard"),
    [("stream_clock", 1), ("stream_delivery_lag", 1), ("stream_demand_windows", 3)],
)
def test_late_records_from_lagging_shard_are_not_dropped(
    topic, new_job, name, rows_per_shard
):
    for shard, time in [(0, "11:00:00"), (0, "11:00:00"), (1, "08:00:00")]:
        topic.send(message(shard, "REQ", MIDTOWN, 60, time), time=time, shard=shard)
        result = topic.feed(new_job(name))
    assert result.count() == 2 * rows_per_shard


def test_drops_duplicate_with_earlier_arrival_timestamp(topic, new_job):
    for time in ("09:00:00", "08:00:00"):
        topic.send(*[message(1, "REQ", MIDTOWN, 60)] * 2, time=time)
        deduplicated = topic.feed(new_job("stream_dedupe"))
    assert to_sorted_tuples(deduplicated.select("record_no")) == [(0,)]


def test_bootstrap_reads_log_once_and_skips_overlapping_messages(
    spark, topic, tmp_path
):
    rides = [
        (ride_id, ride_id, parse_ts("2013-01-07 07:59"), *MIDTOWN, 90, "REQ")
        for ride_id in (1, 2)
    ]
    log = table(spark, MESSAGES_SCHEMA, rides)
    start_row = ("start", 267, 2, 90, 90, 2)
    assert start_row in to_sorted_tuples(
        BootstrappedLiveView(spark, f"{tmp_path}/job", log=log).result()
    )

    unreadable_log = log.where(F.raise_error("the log was read again").isNull())
    for seq, ride_id in [(2, 1), (3, 2)]:
        topic.send(f"{seq},{ride_id},2013-01-07 08:00:00,0,0,60,PKP")
        with crash_before_moving_to("state/version="):
            topic.feed(
                BootstrappedLiveView(spark, f"{tmp_path}/job", log=unreadable_log)
            )
        view = topic.feed(
            BootstrappedLiveView(spark, f"{tmp_path}/job", log=unreadable_log)
        )
    assert to_sorted_tuples(view) == [("end", 267, 1, 90, 90, 1), start_row]


def test_store_ignores_ride_opened_and_closed_in_same_second_across_batches(
    topic, new_job
):
    job = new_job("current_store_upsert")
    topic.send(message(1, "REQ", MIDTOWN, 60), time="08:00:00")
    topic.send(message(1, "PKP", MIDTOWN, 60), time="08:00:05")
    topic.send(
        message(2, "REQ", MIDTOWN, 9), message(3, "REQ", UPTOWN, 9), time="08:00:07.1"
    )
    assert to_sorted_tuples(topic.feed(job).select("zone", "stale")) == [
        (211, False),
        (267, False),
    ]
    topic.send(
        message(2, "PKP", MIDTOWN, 9), message(3, "PKP", UPTOWN, 9), time="08:00:07.9"
    )
    assert to_sorted_tuples(topic.feed(job)) == [
        (267, 1, 60, 60, parse_ts("2013-01-07 08:00:00"), True)
    ]


def test_unions_multiple_sources_into_one_stream(spark, tmp_path, new_job):
    topics = [Topic(spark, tmp_path / name) for name in "ab"]
    for ride_id, topic in enumerate(topics):
        topic.send(message(ride_id, "REQ", MIDTOWN, 60))
    job = new_job("live_zone_job")
    records = stream_records(spark, [str(topic.folder) for topic in topics])
    query = job.start(records, f"{tmp_path}/position")
    query.processAllAvailable()
    query.stop()
    assert to_sorted_tuples(job.result()) == [("current", 267, 2, 60, 60)]


def test_archives_late_messages_to_their_hour_partition_in_sorted_files(
    topic, tmp_path, new_job
):
    for times in (["07:10:00", "08:00:00"], ["07:30:00", "07:05:00", "07:20:00"]):
        topic.send(*(message(1, "ETA", MIDTOWN, 5, time) for time in times * 9))
        topic.feed(new_job("archive_hourly_job"))
    partition_dir = tmp_path / "job/archive/archive_date=2013-01-07/archive_hour=7"
    times_per_file = [
        pq.read_table(path)["ts"].to_pylist() for path in partition_dir.glob("part-*")
    ]
    assert all(times == sorted(times) for times in times_per_file)
    assert sorted(ts.minute for times in times_per_file for ts in times) == sorted(
        [5, 10, 20, 30] * 9
    )


def test_job_rejects_mismatched_checkpoint(spark, topic, tmp_path):
    topic.send(message(1, "REQ", MIDTOWN, 60))
    topic.feed(OpenRides(spark, f"{tmp_path}/job"))
    topic.send(message(2, "REQ", MIDTOWN, 60))
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        topic.feed(OpenRides(spark, f"{tmp_path}/job-without-state"))
    topic.checkpoint = tmp_path / "new-checkpoint"
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        topic.feed(OpenRides(spark, f"{tmp_path}/job"))


def test_stream_bootstraps_from_open_rides_in_stored_log(spark, topic, new_job):
    log = [
        (ride_id, ride_id, parse_ts("2013-01-07 07:59"), *MIDTOWN, 90, "REQ")
        for ride_id in (1, 2)
    ]
    initial_state = open_rides_as_of(
        with_zone(table(spark, MESSAGES_SCHEMA, log)), parse_ts("2013-01-07 08:00")
    )
    for payload in (
        message(1, "PKP", MIDTOWN, 60),
        message(2, "ETA", INVALID_LOCATION, 30),
    ):
        topic.send(payload)
        view = topic.feed(new_job("live_zone_job").starting_from(initial_state))
    assert to_sorted_tuples(view) == [("current", 267, 1, 30, 30)]


def test_job_preserves_session_config(spark, topic, new_job):
    conf_before = spark.conf.getAll
    topic.feed(new_job("stream_dedupe"))
    assert spark.conf.getAll == conf_before


def test_publishes_view_and_clock_to_key_value_store(spark, topic, tmp_path):
    command_log = tmp_path / "commands.jsonl"

    class FakeRedisClient:
        """Fake Redis client that logs its commands to a file."""

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return False

        def pipeline(self):
            return self

        def __getattr__(self, command):
            def record_command(*args, **kwargs):
                with command_log.open("a") as file:
                    print(json.dumps([command, *args, *kwargs.values()]), file=file)

            return record_command

    job = LiveZones(spark, f"{tmp_path}/job", sink=KeyValueSink(FakeRedisClient))
    for msg_type in ("REQ", "PKP"):
        topic.send(message(1, msg_type, MIDTOWN, 60))
        topic.feed(job)
    assert [json.loads(line) for line in command_log.read_text().splitlines()] == [
        ["delete", "current"],
        ["hset", "current", {"267": "1,60.0,60.0"}],
        ["execute"],
        ["publish", "time", "480"],
        ["delete", "current"],
        ["execute"],
        ["publish", "time", "480"],
    ]


def test_parses_kafka_uri_into_connector_options():
    assert kafka_options(
        "kafka://a:9092,b:9092/east,west?minPartitions=64", "subscribe"
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "east,west",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError):
        kafka_options("kafka://a:9092", "subscribe")


def test_from_kafka_assigns_unique_record_numbers_and_local_timestamps(spark):
    rows = [("e", 0, 9, b"a\n"), ("e", 1, 9, None), ("w", 0, 9, b""), ("e", 0, 10, b"")]
    kafka_df = table(
        spark, "topic string, partition int, offset bigint, value binary", rows
    )
    noon_utc = F.lit("2013-01-07 12:00:00Z").cast("timestamp")
    records = from_kafka(
        kafka_df.withColumn("timestamp", noon_utc), ["e", "w"], "America/New_York"
    )
    record_numbers, shards, arrival_times, payloads = zip(*records.collect())
    assert len(set(record_numbers)) == 4 and record_numbers[0] < record_numbers[3]
    assert (shards, payloads) == ((0, 1, 0, 0), ("a\n", None, "", ""))
    assert set(arrival_times) == {parse_ts("2013-01-07 07:00:00")}
