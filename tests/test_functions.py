"""Tests for spatial, time and text column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridewait.functions import times
from ridewait.functions.grid import Grid, grid_zone, neighbourhood_zones
from ridewait.functions.messages import decode_message_type, imputed_wait, verdict
from ridewait.functions.text import (
    encode_stats,
    format_timestamp,
    format_wait,
    serving_key,
)
from tests.samples import parse_ts, table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        return [
            row[0] for row in table(spark, schema, rows).select(expression).collect()
        ]

    return evaluate_expression


def test_grid_zone_includes_only_west_and_north_edges(evaluate):
    zones = {
        (-74.05, 40.89): 0,
        (-73.8701, 40.6801): 399,
        (-73.98, 40.75): 267,
        (-74.05, 40.701): 340,
        (-73.87, 40.75): None,
        (-73.98, 40.68): None,
        (0.0, 0.0): None,
        (None, 40.75): None,
        (float("nan"), 40.75): None,
        (-73.98, float("inf")): None,
    }
    assert evaluate(grid_zone(), "longitude double, latitude double", zones) == [
        *zones.values()
    ]


def test_non_square_grid_numbers_zones_in_row_major_order(evaluate):
    grid = Grid(0, 3, 0, 2, num_cols=3, num_rows=2)
    centres = [(x + 0.5, y + 0.5) for y in (1, 0) for x in range(3)]
    zones = evaluate(grid_zone(grid=grid), "longitude double, latitude double", centres)
    assert zones == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "shape", [(1, 1, 0, 1, 2, 2), (0, 1, 1, 0, 2, 2), (0, 1, 0, 1, 0, 2)]
)
def test_grid_rejects_invalid_bounds_or_zero_cells(shape):
    with pytest.raises(ValueError):
        Grid(*shape)


def test_neighbourhood_zones_do_not_wrap_at_grid_edges(evaluate):
    neighbourhood = F.array_compact(neighbourhood_zones(F.col("zone")))
    assert evaluate(neighbourhood, "zone int", [(0,), (39,), (399,)]) == [
        [0, 1, 20, 21],
        [18, 19, 38, 39, 58, 59],
        [378, 379, 398, 399],
    ]


def test_time_buckets_count_from_midnight(evaluate):
    rows = [
        (parse_ts(f"2013-01-07 {time}"),)
        for time in ("00:00:00", "00:43:30", "23:59:59")
    ]
    assert evaluate(times.time_bucket("ts"), "ts timestamp_ntz", rows) == [0, 43, 1439]
    assert evaluate(times.time_bucket("ts", 1), "ts timestamp_ntz", rows) == [
        0,
        2610,
        86399,
    ]


@pytest.mark.parametrize(
    "text", ["2013-03-10 02:30:01.9", "2013-11-03 01:30:00", "1969-12-31 23:59:59.5"]
)
def test_time_arithmetic_ignores_session_timezone_and_rounds_down(evaluate, text):
    ts = parse_ts(text)
    truncated_ts = ts.replace(microsecond=0)
    time_fields = F.struct(
        times.epoch_seconds("ts"),
        times.floor_time("ts", times.HOUR),
        times.date_of("ts"),
        times.day_of_week("ts"),
        format_timestamp(times.shift_seconds("ts", 0), ":"),
    )
    assert evaluate(time_fields, "ts timestamp_ntz", [(ts,)]) == [
        (
            (truncated_ts - parse_ts("1970-01-01")).total_seconds(),
            truncated_ts.replace(minute=0, second=0),
            ts.date(),
            ts.isoweekday(),
            truncated_ts.isoformat(":"),
        )
    ]


def test_timestamp_literal_converts_date_to_midnight(evaluate):
    assert evaluate(
        times.timestamp_ntz_literal(date(2013, 1, 7)), "id int", [(0,)]
    ) == [parse_ts("2013-01-07")]


@pytest.mark.parametrize("period", [0, -60, 420])
def test_period_must_be_positive_and_divide_day_evenly(period):
    with pytest.raises(ValueError):
        times.validate_period(period)


def test_encode_stats_uses_one_to_six_decimal_places(evaluate):
    encoded = encode_stats(F.col("n"), F.col("mean"), F.col("p90"))
    rows = [(3, 120.0, 168.0), (1, 0.0, 86400.0), (7, 200 / 3, 0.0000005)]
    assert evaluate(encoded, "n bigint, mean double, p90 double", rows) == [
        "3,120.0,168.0",
        "1,0.0,86400.0",
        "7,66.666667,0.000001",
    ]


def test_serving_key_contains_period_and_bucket(evaluate):
    assert evaluate(serving_key(F.col("bucket")), "bucket int", [(42,)]) == ["60b-42"]


def test_format_wait_omits_decimals_for_whole_numbers(evaluate):
    waits = [(189.0,), (0.0,), (46.75,)]
    assert evaluate(format_wait(F.col("wait")), "wait double", waits) == [
        "189",
        "0",
        "46.75",
    ]


def test_imputed_wait_depends_only_on_trip_id(evaluate):
    assert evaluate(imputed_wait(F.col("id")), "id bigint", [(2,), (0,), (1,)]) == [
        227,
        124,
        316,
    ]


def test_decode_message_type_requires_exact_match(evaluate):
    codes = [("REQ",), ("ETA",), ("PKP",), ("pkp",), (None,)]
    names = evaluate(decode_message_type(F.col("code")), "code string", codes)
    assert names == ["REQUEST", "ETA_UPDATE", "PICKUP", None, None]


def test_verdict_tolerates_rounding_error(evaluate):
    deltas = [(0.01,), (-0.01,), (1e-9,), (None,)]
    verdicts = evaluate(verdict(F.col("delta")), "delta double", deltas)
    assert verdicts == ["worse", "better", "same", "no_baseline"]
