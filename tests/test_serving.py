"""Test the key-value records that batch and streaming jobs serve to the front end."""

import pytest

from ridewait.jobs.profile import ProfileStore
from ridewait.operators.serving import explode_record_fields
from ridewait.schemas import PROFILE_SCHEMA
from ridewait.sources.keyvalue import KeyValueSink, scan_hashes
from ridewait.streaming.history import LastKnownZones
from tests.compare import to_sorted_tuples
from tests.crashes import crash_before_moving_to
from tests.samples import MIDTOWN, UPTOWN, table
from tests.topics import Topic, message


@pytest.fixture
def sink(spark, tmp_path):
    return KeyValueSink.folder(spark, f"{tmp_path}/served")


@pytest.fixture
def served(spark, tmp_path):
    return lambda: to_sorted_tuples(
        explode_record_fields(scan_hashes(spark, f"{tmp_path}/served"))
    )


def test_upsert_preserves_other_fields_and_replace_drops_them(
    spark, tmp_path, sink, served
):
    store = ProfileStore(spark, f"{tmp_path}/typical", period=3_600, sink=sink)
    store.replace(
        table(
            spark, PROFILE_SCHEMA, [(1, 5, 1, 6, 6), (1, 6, 1, 6, 6), (2, 5, 1, 6, 6)]
        )
    )
    updates_df = table(spark, PROFILE_SCHEMA, [(1, 5, 2, 7.5, 8)])
    store.upsert(updates_df)
    updated_row = ("3600b-1", "5", "2,7.5,8.0")
    assert served() == [
        updated_row,
        ("3600b-1", "6", "1,6.0,6.0"),
        ("3600b-2", "5", "1,6.0,6.0"),
    ]
    store.replace(updates_df)
    assert served() == [updated_row]


def test_emptied_zones_are_retained_unless_emptied_in_their_first_second(
    spark, tmp_path, sink, served
):
    job = LastKnownZones(spark, f"{tmp_path}/job", sink=sink)
    topic = Topic(spark, tmp_path)
    topic.send(message(1, "REQ", MIDTOWN, 60), time="08:00:00")
    topic.send(
        message(1, "ETA", MIDTOWN, 9), message(2, "REQ", UPTOWN, 9), time="08:00:07.1"
    )
    topic.feed(job)
    assert served() == [
        ("current", "211", "1,9.0,9.0"),
        ("current", "267", "1,9.0,9.0"),
    ]

    pickups = (message(ride_id, "PKP", MIDTOWN, 9, "08:01:00") for ride_id in (1, 2))
    topic.send(*pickups, time="08:00:07.9")
    with crash_before_moving_to("version="):
        topic.feed(job)
    topic.feed(job)
    assert served() == [("current", "267", "1,60.0,60.0")]
    assert (tmp_path / "served/time.log").read_text().split() == ["480", "481", "481"]
