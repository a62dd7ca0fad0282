"""Tests that per-micro-batch reads and retained data stay bounded in long-running streams."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ridewait import session
from ridewait.operators.profile import typical_day
from ridewait.plans import inputs
from ridewait.primitives import quantiles
from ridewait.sources import stores
from ridewait.sources.scratch import stored
from ridewait.sources.topic import stream_records
from ridewait.streaming import promises
from ridewait.streaming.history import LastKnownZones, WorseStreaks, ZoneHistory
from ridewait.streaming.promises import OverdueAlerts, RequestPickupMatcher, SlowPickups
from ridewait.streaming.windows import RequestBursts
from tests.compare import to_sorted_tuples
from tests.samples import MIDTOWN, parse_ts
from tests.topics import Topic, message

BATCHES = 20


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run one micro-batch per payload list and count the files each reads from earlier batches."""
    file_counts = []
    read_parquet = stores.read_parquet

    def read_parquet_spy(*args):
        df = read_parquet(*args)
        current_batch_dir = f"/batch={len(file_counts) - 1}/"
        file_counts[-1] += sum(
            current_batch_dir not in file for file in df.inputFiles()
        )
        return df

    def run_batches(job, batches):
        topic = Topic(spark, tmp_path)
        records_df = stream_records(spark, [str(topic.folder)])
        query = job.start(records_df, str(topic.checkpoint), interval="0 seconds")
        with monkeypatch.context() as patch:
            patch.setattr(stores, "read_parquet", read_parquet_spy)
            for payloads in batches:
                file_counts.append(0)
                topic.send(*payloads)
                query.processAllAvailable()
        query.stop()
        return file_counts

    return run_batches


@pytest.fixture
def leftovers(spark, monkeypatch):
    """List this session's intermediate files and persisted RDD IDs, excluding other runs."""
    config_key = "ridewait.test.sharedFolder"
    workspace_root = session.new_workspace_path(spark)
    folders = [workspace_root, spark.sparkContext.getCheckpointDir()]
    spark.conf.set(config_key, workspace_root)
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", config_key)

    def list_temp_resources():
        files = {
            file
            for folder in folders
            for file in Path(urlparse(folder).path).rglob("*")
        }
        return files, set(spark._jsc.getPersistentRDDs())

    yield list_temp_resources
    spark.conf.unset(config_key)


def make_batches_with_stuck_ride():
    """Yield batches where ride 0's ETA keeps slipping and others are picked up one batch later."""
    for minute in range(BATCHES):
        time = f"08:{minute:02}:00"
        stuck_message = message(0, "ETA" if minute % 2 else "REQ", MIDTOWN, 60, time)
        pickups = [message(minute, "PKP", MIDTOWN, 60, time)] if minute else []
        yield [stuck_message, message(minute + 1, "REQ", MIDTOWN, 60, time), *pickups]


def test_overdue_alerts_read_only_buckets_for_rides_in_batch(
    spark, tmp_path, monkeypatch, run
):
    monkeypatch.setattr(promises, "RIDES_PER_BLOCK", 4)
    job = OverdueAlerts(spark, f"{tmp_path}/job")
    assert max(run(job, make_batches_with_stuck_ride())) == 2
    assert to_sorted_tuples(job.result().select("ride_id", "slip_seconds")) == [
        (0, 180)
    ]
    assert len(list(tmp_path.glob("job/rides/part=0/*"))) == stores.VERSIONS_KEPT


def test_matcher_reads_no_files_from_earlier_batches(spark, tmp_path, run):
    job = RequestPickupMatcher(spark, f"{tmp_path}/job")
    late_pickup = [message(0, "PKP", MIDTOWN, 60, "08:02:30")]
    assert set(run(job, [*make_batches_with_stuck_ride(), late_pickup])) == {0}
    matched = to_sorted_tuples(job.result().select("ride_id", "actual_wait").dropna())
    assert matched == [
        (0, 30),
        (0, 150),
        *((ride_id, 60) for ride_id in range(1, BATCHES)),
    ]


def test_request_bursts_rewrite_only_affected_day_partitions(spark, tmp_path, run):
    timestamps = ["2013-01-05 12:00:00", "2013-01-06 23:59:00", "2013-01-07 00:01:00"]
    job = RequestBursts(spark, f"{tmp_path}/job")
    run(
        job, [[f"0,1,{ts},-73.98,40.75,60,REQ"] for ts in [*timestamps, timestamps[-1]]]
    )
    day_partitions = sorted((tmp_path / "job/bursts").iterdir())
    assert [len(list(partition.iterdir())) for partition in day_partitions] == [1, 1, 2]
    isolated_ts, start_ts, end_ts = map(parse_ts, timestamps)
    assert to_sorted_tuples(job.result()) == [
        (267, isolated_ts, isolated_ts, 1, 60),
        (267, start_ts, end_ts, 3, 60),
    ]


@pytest.mark.parametrize("keep", [session.materialize, stored])
def test_leak_check_detects_materialized_results(spark, leftovers, keep):
    files_before, _ = leftovers()
    keep(spark.range(3))
    assert leftovers()[0] > files_before


@pytest.mark.parametrize(
    "kind", [LastKnownZones, SlowPickups, WorseStreaks, ZoneHistory]
)
def test_stream_does_not_leak_temp_files_or_cached_rdds(
    spark, data_dirs, tmp_path, monkeypatch, leftovers, kind
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)
    static_inputs = {
        SlowPickups: {"history": inputs.rides(spark, data_dirs["rough"])},
        WorseStreaks: {
            "profile": typical_day(inputs.pickups(spark, data_dirs["rough"]))
        },
    }

    files_before, rdds_before = leftovers()
    job = kind(spark, f"{tmp_path}/job", **static_inputs.get(kind, {}))
    topic = Topic(spark, tmp_path)
    for time in ("08:00:00", "08:01:00"):
        topic.send(
            message(1, "REQ", MIDTOWN, 60), message(2, "PKP", MIDTOWN, 60), time=time
        )
    job.catch_up(stream_records(spark, [str(topic.folder)]), str(topic.checkpoint))
    files_after, rdds_after = leftovers()
    assert files_after == files_before and rdds_after <= rdds_before
