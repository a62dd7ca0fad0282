"""Test that expensive DataFrames are computed only once. The malformed input is synthetic."""

from datetime import date

import pytest

from ridewait.jobs.logs import build_message_log
from ridewait.operators.live import compute_outgoing_zone_stats, open_spans
from ridewait.primitives import quantiles
from ridewait.schemas import TOPIC_RECORDS_SCHEMA
from ridewait.session import short_lived_results
from ridewait.sources.topic import stream_records
from ridewait.streaming import live
from ridewait.streaming.landing import Deduplicator
from ridewait.streaming.rehearsal import simulate_day
from tests.compare import to_sorted_tuples
from tests.samples import MIDTOWN, parse_ts, table
from tests.topics import Topic, message

TRIPS_SCHEMA = (
    "trip_id bigint, pickup_datetime string, pickup_longitude double, pickup_latitude double, "
    "wait_time int"
)
PERIODIC_MESSAGES_SCHEMA = "seq bigint, period bigint, ride_id bigint, zone int, wait_time double, msg_type string"


class RowCounter:
    """Count a DataFrame's rows in an accumulator each time they are computed."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df):
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def counter(spark):
    return RowCounter(spark)


@pytest.fixture
def trips(spark):
    """Return a previous-day trip, a duplicated trip and trips with no valid location, id or time."""
    rows = [
        (1, "2013-01-06 08:01:00", *MIDTOWN, 60),
        *[(2, "2013-01-07 08:00:03", *MIDTOWN, 6)] * 2,
        (3, "2013-01-07 08:00:01", None, None, 1),
        (None, "2013-01-07 08:00:03", *MIDTOWN, 6),
        (4, "2013-01-07 08:61:00", *MIDTOWN, 6),
        (5, None, *MIDTOWN, 6),
    ]
    return table(spark, TRIPS_SCHEMA, rows)


def test_log_and_quarantine_share_one_trips_scan(spark, trips, counter, tmp_path):
    log_df = build_message_log(
        counter.watch(trips), date(2013, 1, 7), f"{tmp_path}/out"
    )
    assert to_sorted_tuples(log_df.groupBy("ride_id").count()) == [
        (0, 4),
        (1, 4),
        (2, 2),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert to_sorted_tuples(quarantine_df.select("reason", "trip_id")) == [
        ("id", None),
        ("time", 4),
    ]
    assert counter.rows.value == trips.count()


def test_simulate_day_scans_trips_once_each_for_day_and_history(
    spark, trips, counter, tmp_path
):
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    view_df = simulate_day(
        counter.watch(trips), parse_ts("2013-01-07 08:00:00"), str(tmp_path)
    )
    assert to_sorted_tuples(view_df) == [(267, 2, 4, 4, 60)]
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert counter.rows.value == 2 * trips.count()


def test_simulate_day_handles_empty_input(spark, tmp_path):
    assert simulate_day(
        table(spark, TRIPS_SCHEMA, []), parse_ts("2013-01-07 08:00:00"), str(tmp_path)
    ).isEmpty()


def test_live_batch_is_parsed_once_before_writes(spark, counter, tmp_path, monkeypatch):
    counts_before_writes = []
    run_together = live.run_together

    def record_count_and_run(*args):
        counts_before_writes.append(counter.rows.value)
        run_together(*args)

    monkeypatch.setattr(live, "run_together", record_count_and_run)
    payloads = enumerate([*[message(1, "REQ", MIDTOWN, 60)] * 2, None])
    records = [
        (record_no, 0, parse_ts("2013-01-07 08:00:00"), payload)
        for record_no, payload in payloads
    ]
    job = live.LiveZones(spark, str(tmp_path))
    job.process(
        job.parse(counter.watch(table(spark, TOPIC_RECORDS_SCHEMA, records))), 0
    )
    assert to_sorted_tuples(job.result()) == [("current", 267, 1, 60, 60)]
    assert to_sorted_tuples(job.quarantine.read()) == [(2, None, "fields")]
    assert counts_before_writes == [counter.rows.value] == [len(records)]


@pytest.mark.parametrize("most_values", [0, quantiles.MAX_VALUES_IN_MEMORY])
def test_outgoing_zone_stats_compute_spans_once(
    spark, counter, monkeypatch, most_values
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", most_values)
    monkeypatch.setattr(
        "ridewait.operators.live.open_spans",
        lambda *args: counter.watch(open_spans(*args)),
    )
    rows = [
        *[(0, 1, 1, 5, 60.5, "REQ")] * 2,
        (1, 1, 2, 6, 30, "REQ"),
        (2, 1, 3, None, 20, "REQ"),
        (3, 4, 1, None, 50, "ETA"),
        (4, 4, 2, 6, 3, "PKP"),
        (5, 7, None, 5, 50, "REQ"),
    ]
    messages_df = table(spark, PERIODIC_MESSAGES_SCHEMA, rows)
    with short_lived_results():
        assert to_sorted_tuples(
            compute_outgoing_zone_stats(messages_df, ["seq"], 7)
        ) == [
            (1, 5, 1, 60.5, 60.5),
            (1, 6, 1, 30, 30),
            (4, 5, 1, 50, 50),
            (7, 5, 2, 50, 50),
        ]
    assert counter.rows.value == open_spans(messages_df, ["seq"]).count()


@pytest.mark.parametrize("rows", [[], [(0, 1, 1, 5, 60, "PKP")]])
def test_outgoing_zone_stats_are_empty_without_open_rides(spark, rows):
    assert compute_outgoing_zone_stats(
        table(spark, PERIODIC_MESSAGES_SCHEMA, rows), ["seq"], 1
    ).isEmpty()


def test_removes_duplicates_in_one_pass_over_topic(spark, counter, tmp_path):
    msg1, msg2, msg3, msg4 = (
        message(ride_id, "REQ", MIDTOWN, 60) for ride_id in range(1, 5)
    )
    early_ts = parse_ts("2013-01-07 08:00:00")
    late_ts = parse_ts("2013-01-07 09:00:00")
    batches = [
        [
            (0, late_ts, msg1),
            (2, early_ts, msg1),
            (1, early_ts, msg1),
            (3, early_ts, msg2),
            (4, None, msg2),
        ],
        [(5, late_ts, None), (6, late_ts, ""), (7, late_ts, f"{msg3.strip()},")],
        [
            (1, early_ts, msg1),
            (8, None, message(1, "REQ", MIDTOWN, 60.0)),
            *[(9, late_ts, msg3)] * 2,
        ],
        [(10, early_ts, f"{msg3.strip()}\r\n"), (11, early_ts, msg4)],
    ]
    job = Deduplicator(spark, f"{tmp_path}/job")
    topic = Topic(spark, tmp_path)
    records_df = counter.watch(stream_records(spark, [str(topic.folder)]))
    query = job.start(records_df, str(topic.checkpoint), interval="0 seconds")
    try:
        for batch in batches:
            rows = [
                (record_no, 0, arrived_at, payload)
                for record_no, arrived_at, payload in batch
            ]
            topic.add(table(spark, TOPIC_RECORDS_SCHEMA, rows).coalesce(1))
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.result().select("record_no", "ride_id")) == [
        (1, 1),
        (4, 2),
        (9, 3),
        (11, 4),
    ]
    assert counter.rows.value == sum(map(len, batches))


def test_deduplication_distinguishes_message_types_but_not_signed_zeros(
    spark, tmp_path
):
    topic = Topic(spark, tmp_path)
    msg_types = ("REQ", "ETA", "PKP")
    topic.send(
        *(
            message(1, msg_type, (zero, zero), 5)
            for zero in (-0.0, 0.0)
            for msg_type in msg_types
        )
    )
    deduplicated_df = topic.feed(Deduplicator(spark, f"{tmp_path}/job"))
    actual_df = deduplicated_df.select(
        "record_no", "msg_type", deduplicated_df.longitude.cast("string")
    )
    assert to_sorted_tuples(actual_df) == [
        (record_no, msg_type, "0.0") for record_no, msg_type in enumerate(msg_types)
    ]
