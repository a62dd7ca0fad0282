"""Test the typical-day profile and the jobs that persist it."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from ridewait.jobs.incremental import (
    IncrementalTypicalDay,
    RideTable,
    RollingTypicalDay,
)
from ridewait.jobs.profile import ProfileStore, profile_logs
from ridewait.operators import profile
from ridewait.operators.parsing import with_zone
from ridewait.operators.serving import explode_record_fields
from ridewait.plans import inputs
from ridewait.schemas import MESSAGES_SCHEMA, PROFILE_SCHEMA
from ridewait.sources.files import LOG_HEADER
from ridewait.sources.tables import read_table
from tests.compare import assert_matches_definition, assert_same_table, to_sorted_tuples
from tests.crashes import crash_before_moving_to
from tests.samples import MIDTOWN, parse_ts, table

PICKUP = "ts timestamp_ntz, zone int, wait_time double"


def test_pickup_expands_to_each_minute_of_wait(spark):
    pickups = [
        (parse_ts("2013-01-07 00:43:30"), 17, 189),
        (parse_ts("2013-01-07 00:44:05"), 17, 120),
        (parse_ts("2013-01-08 00:45:59"), 17, 180),
        (parse_ts("2013-01-07 00:01:10"), 267, 185),
        (parse_ts("2013-01-07 12:00:00"), 267, 59),
        (parse_ts("2013-01-07 12:00:00"), None, 600),
    ]
    expected = [
        (0, 267, 1, 60, 60),
        (40, 17, 1, 180, 180),
        (41, 17, 1, 120, 120),
        (42, 17, 3, 120, 168),
        (43, 17, 2, 90, 114),
        (44, 17, 1, 60, 60),
        (1438, 267, 1, 180, 180),
        (1439, 267, 1, 120, 120),
    ]
    profile_df = profile.typical_day(table(spark, PICKUP, pickups))
    np.testing.assert_allclose(to_sorted_tuples(profile_df), expected)


@pytest.mark.parametrize("period", [1, 9])
def test_sweep_matches_row_expansion_for_short_periods(spark, period):
    rng = Random(period)
    midnight = parse_ts("2013-01-07")
    pickups = [
        (
            midnight + timedelta(seconds=rng.randint(-900, 900)),
            zone,
            rng.expovariate(1 / 300),
        )
        for zone in rng.choices([1, 2], k=200)
    ]
    # Waits of about a day make zone 1 large enough to use the sweep algorithm, unlike zone 2.
    pickups += [(midnight, 1, 86_400 - 99 * i) for i in range(9)] + pickups[:20]
    counts_df = profile.count_pickups(
        profile.bucket_pickups(table(spark, PICKUP, pickups), period)
    )
    expected_df = profile.profile_from_tallies(counts_df, period=period)
    assert_same_table(
        profile.typical_day(table(spark, PICKUP, pickups), period),
        expected_df.toArrow(),
    )


def test_invalid_grid_settings_are_reported(spark, data_dirs):
    settings_df = read_table(spark, data_dirs["rough"], "grid_settings")
    valid_settings, skip_reasons = profile.validate_grid_settings(settings_df)
    assert {setting.grid_id for setting in valid_settings} == {1, 2, 3}
    assert skip_reasons.keys() == {4, 5, 6, 7}
    assert "420" in skip_reasons[4]


def test_batch_job_is_idempotent(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [
        LOG_HEADER,
        "95,7,2013-01-07 00:43:30,-73.89,40.885,130,PKP\r",
        "96,8,2013-",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    for _ in range(2):
        store = ProfileStore(spark, str(tmp_path / "store"))
        profile_logs(spark, str(tmp_path / "log.csv"), store)
        assert to_sorted_tuples(explode_record_fields(store.records())) == [
            ("60b-41", "17", "1,120.0,120.0"),
            ("60b-42", "17", "1,60.0,60.0"),
        ]
        assert to_sorted_tuples(store.quarantine()) == [("96,8,2013-", "fields")]


def test_store_rejects_mismatched_period(spark, tmp_path):
    ProfileStore(spark, str(tmp_path), period=300).replace(
        table(spark, PROFILE_SCHEMA, [])
    )
    with pytest.raises(ValueError, match="300"):
        ProfileStore(spark, str(tmp_path))


def test_upsert_preserves_other_zones_and_is_idempotent(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.replace(table(spark, PROFILE_SCHEMA, [(5, 1, 1, 60, 60), (5, 2, 1, 60, 60)]))
    updates_df = table(spark, PROFILE_SCHEMA, [(5, 2, 3, 120, 168), (6, 2, 1, 60, 60)])
    assert [row[-1] for row in to_sorted_tuples(store.upsert(updates_df))] == [
        "kept",
        "updated",
        "added",
    ]
    store.upsert(updates_df)
    assert to_sorted_tuples(store.profile()) == [
        (5, 1, 1, 60, 60),
        *to_sorted_tuples(updates_df),
    ]


@pytest.mark.parametrize(
    "kind, name",
    [
        (IncrementalTypicalDay, "typical_day_incremental"),
        (RideTable, "ride_table_merge"),
    ],
)
def test_out_of_order_loads_apply_exactly_once_after_crash(
    spark, data_dirs, tmp_path, kind, name
):
    loads = inputs.split_message_loads(spark, data_dirs["rough"])[::-1]
    assert len(loads) == 3
    rows_before_crash = to_sorted_tuples(
        inputs.apply_loads(kind(spark, str(tmp_path)), loads[:1])
    )

    with crash_before_moving_to("version=1"):
        inputs.apply_loads(kind(spark, str(tmp_path)), loads)
    restarted_job = kind(spark, str(tmp_path))
    assert to_sorted_tuples(restarted_job.result()) == rows_before_crash

    assert_matches_definition(
        inputs.apply_loads(restarted_job, loads), name, data_dirs["rough"]
    )
    assert restarted_job.applied_loads() == ["load-0", "load-1", "load-2"]


def test_rolling_week_evicts_expired_dates_from_state(spark, tmp_path):
    job = RollingTypicalDay(spark, str(tmp_path))
    early_pickups = [
        (parse_ts("2013-01-01 10:00"), 1, 60),
        (parse_ts("2013-01-02 00:00"), 2, 60),
    ]
    job.apply("early", table(spark, PICKUP, early_pickups))
    job.apply(
        "outside the grid",
        table(spark, PICKUP, [(parse_ts("2013-01-08 09:00"), None, 0)]),
    )
    job.apply("filed late", table(spark, PICKUP, early_pickups[:1]))

    assert to_sorted_tuples(job.result()) == [
        (1439, 2, 1, 60, 60, date(2013, 1, 2), date(2013, 1, 8))
    ]
    assert to_sorted_tuples(job.store.read("tallies").select("pickup_date")) == [
        (date(2013, 1, 2),)
    ]


def test_load_rewrites_only_files_with_affected_rides(spark, tmp_path):
    def apply_and_list_files(load_name, ride_id, msg_type):
        message = (0, ride_id, parse_ts("2013-01-07"), *MIDTOWN, 60, msg_type)
        ride_table.apply(load_name, with_zone(table(spark, MESSAGES_SCHEMA, [message])))
        return ride_table.files()

    ride_table = RideTable(spark, str(tmp_path))
    (first_ride_file,) = apply_and_list_files("first ride", 1, "REQ")
    (second_ride_file,) = set(apply_and_list_files("second ride", 2, "REQ")) - {
        first_ride_file
    }
    files = apply_and_list_files("second ride again", 2, "PKP")
    assert first_ride_file in files and second_ride_file not in files
    assert to_sorted_tuples(ride_table.result().select("ride_id", "status")) == [
        (1, "waiting"),
        (2, "picked_up"),
    ]
