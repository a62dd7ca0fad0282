"""Tests for the output files of the log jobs. Malformed lines are synthetic test data."""

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridewait.jobs import logs, publish
from ridewait.jobs.compaction import compact_archive
from ridewait.jobs.publish import prepare_raw_lines, publish_to_folder
from ridewait.operators.eventlog import expand_eta_updates, prepare_valid_trips
from ridewait.operators.parsing import with_zone
from ridewait.operators.rides import open_rides
from ridewait.plans import inputs
from ridewait.plans.logs.queries import LOG_DAY, publish_messages
from ridewait.schemas import LOG_FIELDS, MESSAGE_PART_SCHEMA
from ridewait.sources.archive import scan_archive, scan_archive_range, write_archive
from ridewait.sources.files import (
    LOG_HEADER,
    scan_message_log,
    scan_numbered_lines,
    scan_trips_csv,
)
from ridewait.sources.tables import read_table
from tests.compare import to_sorted_tuples
from tests.crashes import crash_before_moving_to
from tests.samples import MIDTOWN, parse_ts, table


def read_lines_by_file(folder: Path) -> list[list[str]]:
    return [path.read_text().splitlines() for path in sorted(folder.glob("part-*"))]


def test_eta_updates_are_generated_every_two_seconds(spark):
    noon = parse_ts("2013-01-07 12:00:00")
    requests = [(int(wait), noon, *MIDTOWN, wait) for wait in (0, 1, 2, 3, 4, 7.9)]
    updates_df = expand_eta_updates(table(spark, MESSAGE_PART_SCHEMA, requests))
    assert [
        (ride_id, ts.second, wait)
        for ride_id, ts, _, _, wait in to_sorted_tuples(updates_df)
    ] == [
        (3, 2, 1),
        (4, 2, 2),
        (7, 2, 5),
        (7, 4, 3),
        (7, 6, 1),
    ]


def test_trip_id_and_wait_time_columns_are_optional(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "vendor,pickup_latitude,pickup_longitude,pickup_datetime\n"
        '"a, b",40.75,-73.98,2013-01-07 10:00:00\n'
        "c,40.75,-73.98,2013-01-07 00:00:00\n"
        "d,40.75,-73.98,yesterday\n"
    )
    trips_df = scan_trips_csv(spark, str(tmp_path / "trips.csv"))
    logs.write_requests_and_pickups(trips_df, date(2013, 1, 7), str(tmp_path / "out"))

    written = (
        sum(read_lines_by_file(tmp_path / "out" / kind), [])
        for kind in ("request", "pickup")
    )
    wait = (
        prepare_valid_trips(trips_df)
        .where("imputed AND hour(pickup_ts) = 10")
        .first()
        .wait_time
    )
    assert list(written) == [
        [
            f"0,{parse_ts('2013-01-07 10:00:00') - timedelta(seconds=wait)},-73.98,40.75,{wait}"
        ],
        [f"0,2013-01-07 10:00:00,-73.98,40.75,{wait}"],
    ]
    quarantine = pq.read_table(
        tmp_path / "out/quarantine", columns=["pickup_datetime", "reason"]
    )
    assert quarantine.to_pylist() == [
        {"pickup_datetime": "yesterday", "reason": "time"}
    ]


def test_imputed_wait_is_independent_of_input_splits_and_other_files(spark, tmp_path):
    def write_trips(filename, longitudes):
        rows = (f"2013-01-07 10:00:00,{longitude},40.75\n" for longitude in longitudes)
        header = "pickup_datetime,pickup_longitude,pickup_latitude\n"
        (tmp_path / filename).write_text(header + "".join(rows))

    def collect_waits():
        trips_df = prepare_valid_trips(scan_trips_csv(spark, str(tmp_path)))
        return to_sorted_tuples(
            trips_df.where("longitude < 500").select("longitude", "wait_time")
        )

    write_trips("b.csv", range(500))
    baseline = collect_waits()
    write_trips("a.csv", range(500, 2_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert collect_waits() == baseline and len({wait for _, wait in baseline}) > 250
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_trips_accepts_decimal_waits_and_quarantines_invalid_ids(spark, tmp_path):
    rows = [("0", "189.0"), ("1", "-0.5"), ("2", "NaN"), ("x", ""), ("", "5")]
    (tmp_path / "trips.csv").write_text(
        "trip_id,wait_time,pickup_datetime,pickup_longitude,pickup_latitude\n"
        + "".join(
            f"{trip_id},{wait},2013-01-07 10:00:00,0,0\n" for trip_id, wait in rows
        )
    )
    logs.load_trips(scan_trips_csv(spark, f"{tmp_path}/trips.csv"), f"{tmp_path}/out")
    trips_df = spark.read.parquet(f"{tmp_path}/out/trips").select(
        "trip_id", "wait_time", "imputed"
    )
    assert to_sorted_tuples(trips_df) == [
        (0, 189, False),
        (1, 316, True),
        (2, 227, True),
    ]
    assert pq.read_table(tmp_path / "out/quarantine")["reason"].to_pylist() == [
        "id",
        "id",
    ]


def test_merged_logs_have_headers_and_normalized_numbers(spark, tmp_path):
    lines = [
        ("pickup", "7,2013-01-07 10:00:00,-73.98,40.75,0.0"),
        ("eta", "8,2013-01-07 10:00:00,-73.98,40.75,2.5"),
        ("request", "7,2013-01-07 10:00:00,-73.98,40.75,0"),
        ("request", ",request_datetime,longitude,latitude,wait_time"),
    ]
    logs.merge_message_files(
        table(spark, "kind string, line string", lines), f"{tmp_path}/out"
    )
    files = read_lines_by_file(tmp_path / "out/log")
    assert {file[0] for file in files} == {LOG_HEADER}
    assert [line for file in files for line in file[1:]] == [
        "0,7,2013-01-07 10:00:00,-73.98,40.75,0,REQ",
        "1,8,2013-01-07 10:00:00,-73.98,40.75,2.5,ETA",
        "2,7,2013-01-07 10:00:00,-73.98,40.75,0,PKP",
    ]
    assert pq.read_table(tmp_path / "out/quarantine")["reason"].to_pylist() == ["id"]


def test_message_log_is_ordered_across_files_and_has_no_open_rides(
    spark, data_dirs, tmp_path
):
    trips_df = read_table(spark, data_dirs["rough"], "taxi_trips")
    logs.build_message_log(trips_df, LOG_DAY, f"{tmp_path}/out", step=30)
    files = read_lines_by_file(tmp_path / "out/log")
    seq_numbers = [int(line.split(",")[0]) for file in files for line in file[1:]]
    assert len(files) > 1 and seq_numbers == list(range(len(seq_numbers)))
    assert open_rides(
        with_zone(scan_message_log(spark, f"{tmp_path}/out/log")), ["seq"]
    ).isEmpty()


def test_strict_load_fails_on_rejected_line_but_allows_header(spark, tmp_path):
    valid_rows = [(LOG_HEADER,), ("0,7,2013-01-07 10:00:00,-73.98,40.75,0,REQ",)]
    logs.load_message_log(
        table(spark, "line string", valid_rows), f"{tmp_path}/good", strict=True
    )
    with pytest.raises(logs.RejectedLineError, match="fields: '1,7'"):
        lines_df = table(spark, "line string", [*valid_rows, ("1,7",)])
        logs.load_message_log(lines_df, f"{tmp_path}/bad", strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["good"]


def test_lines_are_numbered_across_files_in_filename_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("fourth and longest\n")
    (tmp_path / "a.csv").write_bytes(b"one\r\n\nt\rhree")
    numbered = to_sorted_tuples(scan_numbered_lines(spark, str(tmp_path)))
    assert numbered == list(enumerate(["one\r", "", "t\rhree", "fourth and longest"]))


def assert_published_in_order(records_df, lines_df):
    def get_ride_key(line):
        return tuple(line.rstrip("\r\n").split(",")[1:2])

    expected_payloads = {
        line_id: line + "\n"
        for line_id, line in lines_df.select("line_id", "line").collect()
        if line is not None and get_ride_key(line) != ("ride_id",)
    }
    offsets_by_shard = defaultdict(list)
    shards_by_ride = defaultdict(set)
    for line_id, payload, shard, offset in to_sorted_tuples(records_df):
        assert expected_payloads.pop(line_id) == payload
        offsets_by_shard[shard].append(offset)
        shards_by_ride[get_ride_key(payload)].add(shard)
    assert not expected_payloads
    assert offsets_by_shard == {
        shard: list(range(len(offsets_by_shard[shard]))) for shard in (0, 1)
    }
    assert {len(shards) for shards in shards_by_ride.values()} == {1}


@pytest.mark.parametrize("data", ["rough", "sf0.01"])
def test_lines_are_published_exactly_once_and_ordered_per_ride(spark, data_dirs, data):
    lines_df = read_table(spark, data_dirs[data], "log_lines")
    assert_published_in_order(publish_messages(spark, data_dirs[data]), lines_df)


def test_publish_resumes_after_crash(spark, data_dirs, tmp_path):
    lines_df = read_table(spark, data_dirs["rough"], "log_lines")
    with crash_before_moving_to("batch=1"):
        publish_to_folder(prepare_raw_lines(lines_df), str(tmp_path), commits=2)
    topic_df = publish_to_folder(prepare_raw_lines(lines_df), str(tmp_path), commits=3)
    assert_published_in_order(
        topic_df.select("record_no", "payload", "shard", "shard_offset"), lines_df
    )
    arrival_order = [
        record_no
        for _, record_no in to_sorted_tuples(topic_df.select("arrived_at", "record_no"))
    ]
    assert arrival_order == sorted(arrival_order)


def make_daily_log(spark, day, count):
    lines = [
        (seq, f"{seq},{seq % 7},2013-01-0{day} 10:00:00,0,0,5,ETA")
        for seq in range(count)
    ]
    return prepare_raw_lines(table(spark, "line_id bigint, line string", lines))


def test_publish_is_idempotent_per_log_across_crashes_and_reruns(spark, tmp_path):
    monday_df = make_daily_log(spark, 7, 100)
    tuesday_df = make_daily_log(spark, 8, 120)
    publish_to_folder(monday_df, str(tmp_path))
    with crash_before_moving_to("batch=2"):
        publish_to_folder(tuesday_df, str(tmp_path), commits=2)
    for lines_df in (monday_df, tuesday_df, tuesday_df):
        topic_df = publish_to_folder(lines_df, str(tmp_path))

    expected = [
        f"{row.line}\n"
        for lines_df in (monday_df, tuesday_df)
        for row in lines_df.collect()
    ]
    assert to_sorted_tuples(topic_df.select("record_no", "payload")) == list(
        enumerate(expected)
    )
    assert topic_df.select("shard", "shard_offset").distinct().count() == 220


def test_named_source_is_published_incrementally(spark, tmp_path):
    for count in (3, 5):
        topic_df = publish_to_folder(
            make_daily_log(spark, 7, count), str(tmp_path), source="monday"
        )
    assert to_sorted_tuples(topic_df.select("line_id")) == list(zip(range(5)))


def test_publish_to_kafka_skips_already_published_lines(spark, tmp_path, monkeypatch):
    sent_lines = []

    def fake_write_to_kafka(rows, key, payload, location):
        sent_lines.extend(row.line for row in rows.collect())

    monkeypatch.setattr(publish, "write_to_kafka", fake_write_to_kafka)
    for day, count in [(7, 100), (8, 120), (7, 100)]:
        lines_df = make_daily_log(spark, day, count)
        publish.publish_to_kafka(lines_df, "kafka://a/b", str(tmp_path), commits=2)
    assert len(sent_lines) == len(set(sent_lines)) == 220


@pytest.fixture
def archive(spark, data_dirs, tmp_path):
    messages_df = inputs.messages(spark, data_dirs["rough"]).select(*LOG_FIELDS)
    write_archive(messages_df, str(tmp_path / "archive"))
    return tmp_path / "archive"


def test_range_scan_prunes_hourly_partitions(spark, archive):
    start = parse_ts("2013-01-07 23:30")
    end = parse_ts("2013-01-08 01:00")
    all_rows = to_sorted_tuples(scan_archive(spark, str(archive)).select("seq", "ts"))
    expected = [(seq, ts) for seq, ts in all_rows if start <= ts < end]
    for path in archive.glob("*/*/part-*"):
        if not (path.match("*01-07/*=23/*") or path.match("*01-08/*=0/*")):
            path.write_text("no longer Parquet")
    result_df = scan_archive_range(spark, str(archive), start, end)
    assert expected and to_sorted_tuples(result_df.select("seq", "ts")) == expected


def test_compaction_sorts_by_timestamp_and_is_idempotent(spark, archive, tmp_path):
    with crash_before_moving_to("once"):
        compact_archive(spark, str(archive), f"{tmp_path}/once")
    first_run_df = compact_archive(spark, str(archive), f"{tmp_path}/once")
    second_run_df = compact_archive(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert to_sorted_tuples(second_run_df) == to_sorted_tuples(
        first_run_df.withColumn("rows_before", first_run_df.rows_after)
    )
    for path in tmp_path.glob("once/*/*/part-*"):
        timestamps = pq.read_table(path, columns=["ts"])["ts"].to_pylist()
        assert timestamps == sorted(timestamps)
