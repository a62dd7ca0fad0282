"""Small test cases with hand-computed results, covering ties, boundaries and missing values."""

from datetime import date, datetime, timedelta
from math import exp

import pytest

from ridewait.functions.grid import CITY_GRID
from ridewait.operators import promises
from ridewait.plans.catalog import query_catalog
from ridewait.sources.files import LOG_HEADER
from tests.compare import to_sorted_tuples
from tests.rough_data import write_tables


def t(time, day=7):
    """Return a datetime in January 2013. The default day, the 7th, is a Monday."""
    return datetime.fromisoformat(f"2013-01-{day:02} {time}")


def point(cell, side=20):
    """Return the centre of a zone or finer grid cell, or an out-of-bounds point for None."""
    if cell is None:
        return 0.0, 0.0
    row, column = divmod(cell, side)
    lng_delta = CITY_GRID.max_lng - CITY_GRID.min_lng
    lat_delta = CITY_GRID.min_lat - CITY_GRID.max_lat
    return (
        CITY_GRID.min_lng + lng_delta * (column + 0.5) / side,
        CITY_GRID.max_lat + lat_delta * (row + 0.5) / side,
    )


def log(*messages):
    """Build stored log rows from (ride ID, type, time, wait, zone) tuples in arrival order."""
    return [
        (seq, ride_id, ts, *point(zone), wait, msg_type)
        for seq, (ride_id, msg_type, ts, wait, zone) in enumerate(messages)
    ]


def pickups(*rides):
    """Build pickup log rows from (time, wait, zone) tuples, assigning ride IDs from 0."""
    return log(*((ride_id, "PKP", *pickup) for ride_id, pickup in enumerate(rides)))


def line(ride_id, msg_type, ts, wait, zone, seq=0):
    return ",".join(map(str, [seq, ride_id, ts, *point(zone), wait, msg_type]))


def topic(*records):
    """Build topic records from (arrival time, ride ID, type, event time, wait, zone) tuples."""
    return [
        (record_no, 0, arrived_at, line(*message))
        for record_no, (arrived_at, *message) in enumerate(records)
    ]


def trips(*drives):
    """Build trip rows from (pickup time, drop-off time, pickup zone, drop-off zone) tuples."""
    return [
        (
            trip_no,
            str(start),
            str(end),
            1,
            1.0,
            *point(origin),
            *point(destination),
            None,
        )
        for trip_no, (start, end, origin, destination) in enumerate(drives)
    ]


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that asserts a query's sorted output. Omitted input tables are empty."""

    def assert_rows(query_name, expected, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp("example"), tables)
        approx_rows = [
            [pytest.approx(v) if isinstance(v, float) else v for v in row]
            for row in expected
        ]
        assert [
            *map(list, to_sorted_tuples(query_catalog()[query_name](spark, data_dir)))
        ] == approx_rows

    return assert_rows


def test_wait_cube_counts_first_pickup_per_ride_in_every_subtotal(check):
    messages = log(
        (1, "PKP", t("08:30"), 9_000, 5),
        (1, "PKP", t("08:00"), 600, 5),
        (1, "PKP", t("08:00"), 7, 5),
        (2, "PKP", t("09:00"), 700, 5),
        (3, "PKP", t("08:00"), 50, None),
        (3, "PKP", t("08:01"), 50, 5),
    )
    by_hour = [
        (-1, 2, 650, 650, 690.0, 700, 1),
        (8, 1, 600, 600, 600, 600, 0),
        (9, 1, 700, 700, 700, 700, 1),
    ]
    expected = [
        (zone, day, *row) for zone in (-1, 5) for day in (-1, 1) for row in by_hour
    ]
    check("wait_cube", expected, ride_messages=messages)


def test_underserved_zones_require_five_rides_and_ratio_above_threshold(check):
    rides_8am = (
        [(t("08:00"), 200, 1)] * 5
        + [(t("08:00"), 200, 2)] * 4
        + [(t("08:00"), 0, 3)] * 9
    )
    rides_9am = [(t("09:00"), 125, 4)] * 5 + [(t("09:00"), 75, 5)] * 5
    expected = [
        (1, 5, 200, 200, 100, 2, True),
        (2, 4, 200, 200, 100, 2, False),
        (3, 9, 0, 0, 100, 0, False),
        (4, 5, 125, 125, 100, 1.25, False),
        (5, 5, 75, 75, 100, 0.75, False),
        (6, 1, 0, 0, 0, None, False),
    ]
    check(
        "underserved_zones",
        expected,
        ride_messages=pickups(*rides_8am, *rides_9am, (t("10:00"), 0, 6)),
    )


def test_hour_vs_typical_excludes_own_date_from_baseline(check):
    rides = [
        (t("08:59:59", day), wait, 1) for day, wait in [(7, 100), (8, 200), (9, 300)]
    ]
    expected = [
        (1, t("08:00"), 1, 100, 2, 250, "better"),
        (1, t("09:00"), 1, 50, 0, None, "no_baseline"),
        (1, t("08:00", 8), 1, 200, 2, 200, "same"),
        (1, t("08:00", 9), 1, 300, 2, 150, "worse"),
    ]
    check(
        "hour_vs_typical", expected, ride_messages=pickups(*rides, (t("09:00"), 50, 1))
    )


def test_slow_episodes_span_midnight_but_not_empty_or_at_threshold_hours(check):
    rides = [(t("23:10"), 100), (t("23:20"), 900), (t("00:00", 8), 800)]
    rides += [(t("01:00", 8), 450), (t("02:00", 8), 451), (t("04:00", 8), 500)]
    expected = [
        (1, t("23:00"), t("00:00", 8), 2, 3, 600, 900),
        (1, t("02:00", 8), t("02:00", 8), 1, 1, 451, 451),
        (1, t("04:00", 8), t("04:00", 8), 1, 1, 500, 500),
    ]
    check(
        "slow_episodes",
        expected,
        ride_messages=pickups(*((*ride, 1) for ride in rides)),
    )


def test_rolling_zone_wait_uses_calendar_day_window(check):
    rides = [
        (t("08:00", day), wait, 1)
        for day, wait in [(1, 100), (7, 200), (8, 400), (15, 50)]
    ]
    expected = [
        (1, date(2013, 1, 1), 1, 1, 100, 100, None),
        (1, date(2013, 1, 7), 1, 2, 150, 190.0, None),
        (1, date(2013, 1, 8), 1, 2, 300, 380.0, 100),
        (1, date(2013, 1, 15), 1, 1, 50, 50, 300),
    ]
    check("rolling_zone_wait", expected, ride_messages=pickups(*rides))


def test_longest_waits_breaks_ties_by_time_then_ride_id(check):
    rides = [(t("09:00"), 60, 1)] * 10 + [(t("08:00"), 60, 1), (t("10:00"), 61, 1)]
    expected = [(1, 1, 11, t("10:00"), 61), (1, 2, 10, t("08:00"), 60)]
    expected += [(1, ride_id + 3, ride_id, t("09:00"), 60) for ride_id in range(8)]
    check("longest_waits", expected, ride_messages=pickups(*rides) * 2)


def test_neighbourhood_does_not_wrap_around_grid_edge(check):
    messages = pickups(
        (t("08:00"), 100, 19), (t("08:00"), 100, 19), (t("08:00"), 400, 18)
    )
    combined_stats = (3, 200, 340.0)
    expected = [
        (17, 8, 0, None, 1, 400, 400),
        (18, 8, 1, 400, *combined_stats),
        (19, 8, 2, 100, *combined_stats),
        (37, 8, 0, None, 1, 400, 400),
        (38, 8, 0, None, *combined_stats),
        (39, 8, 0, None, *combined_stats),
    ]
    check("neighbourhood_wait", expected, ride_messages=messages)


def test_wait_survival_censors_ride_without_pickup_at_last_message(check):
    messages = log(
        *((ride_id, "REQ", t("08:00"), 60, 1) for ride_id in range(5)),
        (0, "PKP", t("08:00:59"), 59, None),
        (1, "ETA", t("08:01:00"), 9, 2),
        (2, "PKP", t("08:01:59"), 119, 1),
        (3, "PKP", t("08:05:00"), 300, 1),
        (4, "PKP", t("07:59:59"), 0, 1),
    )
    expected = [(1, 0, 4, 1, 0, 0.75), (1, 1, 3, 1, 1, 0.5), (1, 5, 1, 1, 0, 0.0)]
    check("wait_survival", expected, ride_messages=messages)


def test_tied_waits_form_one_step_in_empirical_cdf(check):
    messages = pickups((t("08:00"), 600, 1), (t("08:00"), 600, 1), (t("08:00"), 0, 2))
    expected = [(1, 2, 600, 1 - exp(-2), 1 - exp(-1)), (2, 1, 0, 1.0, None)]
    check("wait_distribution_fit", expected, ride_messages=messages)


def test_wait_interval_includes_start_and_excludes_pickup(check):
    messages = pickups(
        (t("08:02"), 120.9, 1), (t("08:01:10"), 20, 1), (t("08:03:50"), 40, 1)
    )
    expected = [(t("08:00"), 1, 1, 120, 120, 0), (t("08:01"), 1, 2, 35, 55.0, 60)]
    check("waiting_timeline", expected, ride_messages=messages)


def test_peak_waiting_returns_earliest_peak_and_treats_adjacent_waits_as_disjoint(
    check,
):
    waits = [
        ("08:00:10", 10),
        ("08:00:20", 10),
        ("08:00:25", 10),
        ("09:00", 1),
        ("09:00", 1),
    ]
    messages = pickups(
        *((t(time), wait, 1) for time, wait in waits), (t("08:00"), 0.9, 2)
    )
    check("peak_waiting", [(1, 2, t("08:00:15"), 26, 32)], ride_messages=messages)


def test_queue_at_request_uses_exclusive_bounds(check):
    waits = [("08:00:10", 10), ("08:00:10", 5), ("08:00:30", 20), ("08:00:11", 0)]
    expected = [
        (0, 1, t("08:00:00"), 10, 0, None, None),
        (1, 1, t("08:00:05"), 5, 1, None, None),
        (2, 1, t("08:00:10"), 20, 0, None, None),
        (3, 1, t("08:00:11"), 0, 1, 5, t("08:00:10")),
    ]
    messages = pickups(*((t(time), wait, 1) for time, wait in waits))
    check("queue_at_request", expected, ride_messages=messages)


def test_log_file_audit_compares_messages_across_rejected_lines(check):
    def make_eta_line(seq, time):
        return line(1, "ETA", t(time), 5, 1, seq)

    raw_lines = [
        LOG_HEADER,
        make_eta_line(0, "08:05"),
        None,
        make_eta_line(4, "08:00"),
        make_eta_line(4, "08:00"),
    ]
    lines = [
        (line_no, "a", text)
        for line_no, text in enumerate([*raw_lines, make_eta_line(2, "08:01")])
    ]
    expected = [
        ("a", 6, 1, 1, 4, 2, 1, 1, t("08:00"), t("08:05")),
        ("b", 1, 0, 1, 0, 0, 0, 0, None, None),
    ]
    check("log_file_audit", expected, log_lines=[*lines, (9, "b", "")])


def test_ride_log_audit_counts_duplicate_rows_once(check):
    messages = log(
        (1, "REQ", t("08:00"), 50, 1),
        (1, "PKP", t("08:01"), 60, 2),
        (2, "PKP", t("08:01"), 59.5, None),
        (2, "REQ", t("08:00"), 60, None),
        (3, "ETA", t("08:00"), 60, 1),
    )
    expected = [
        (1, 1, 0, 1, 0, 2, 0, True),
        (2, 1, 0, 1, 1, 0, 0.5, False),
        (3, 0, 1, 0, 0, 1, None, False),
    ]
    check("ride_log_audit", expected, ride_messages=messages * 2)


def test_message_is_late_when_over_two_minutes_behind_max_prior_event_time(check):
    times = ["08:02:01", "08:00:01", "08:00:00", "07:59:59", "09:00:00"]
    messages = log(
        *((ride_id, "ETA", t(time), 5, None) for ride_id, time in enumerate(times))
    )
    expected = [
        (2, 2, t("08:00:00"), t("08:02:01"), 121, False),
        (3, 3, t("07:59:59"), t("08:02:01"), 122, True),
    ]
    check("late_messages", expected, ride_messages=messages * 2)


def test_update_gaps_orders_by_event_time_then_arrival(check):
    updates = [("08:00:09", 70), ("08:00:00", 60), ("08:00:00", 70), ("08:00:05", 70)]
    updates += [("08:00:11", 50), ("08:00:14", 50)]
    other_messages = [(1, "PKP", t("09:00"), 9, 1), (2, "REQ", t("08:00"), 9, 1)]
    messages = log(
        *((1, "ETA", t(time), wait, 1) for time, wait in updates), *other_messages
    )
    check("update_gaps", [(1, 5, 2.8, 5, 4, 1, 2)], ride_messages=messages * 2)


def test_eta_accuracy_includes_estimates_through_pickup_second(check):
    estimates = [
        ("07:58:00", 59),
        ("07:59:00", 0),
        ("08:00:00", 2_000),
        ("08:00:01", 5),
    ]
    other_messages = [(1, "PKP", t("08:00"), 120, None), (2, "REQ", t("07:00"), 9, 1)]
    messages = log(
        *((1, "ETA", t(time), wait, None) for time, wait in estimates), *other_messages
    )
    expected = [(7, 0, 2, 60.5, 60.5, 60.9, 1), (8, 15, 1, -2_000, 2_000, 2_000, 0)]
    check("eta_accuracy", expected, ride_messages=messages * 2)


def test_traffic_queries_count_duplicates_and_break_ties_by_time(check):
    early, late = t("08:00:00"), t("08:00:01")
    messages = log(
        (1, "REQ", late, 9, None),
        (1, "PKP", t("08:00:00.9"), 9, None),
        (1, "ETA", early, 9, None),
        (1, "eta", early, 9, None),
        (None, "ETA", early, 9, None),
    )
    tables = {"ride_messages": messages + messages[:1]}
    check("messages_per_second", [(early, 2, 0, 1, 1), (late, 2, 2, 0, 0)], **tables)
    check("busiest_seconds", [(1, early, 2), (2, late, 2)], **tables)
    preview_rows = [
        (1, 1, early, "PKP"),
        (2, 2, early, "ETA"),
        (3, 0, late, "REQ"),
        (4, 0, late, "REQ"),
    ]
    expected = [
        (position, seq, 1, ts, 0, 0, 9, msg_type)
        for position, seq, ts, msg_type in preview_rows
    ]
    check("preview_messages", expected, **tables)


def test_peak_seconds_includes_ties_and_rejects_count_only_toward_total_rows(check):
    events = [
        ("eta", 1),
        ("request", 1),
        ("eta", 2),
        ("eta", 2),
        ("eta", 3),
        ("other", 3),
    ]
    lines = [
        (line_no, "a", kind, f"1,{t(f'08:00:0{s}')},0,0,5")
        for line_no, (kind, s) in enumerate(events)
    ]
    tables = {
        "staged_lines": [*lines, (9, "a", "request", None)],
        "taxi_trips": trips((t("08:00"), None, 1, 1), ("never", None, 1, 1)),
    }
    check("peak_seconds", [(t("08:00:01"), 2), (t("08:00:02"), 2)], **tables)
    expected = [("eta", 4, 4), ("pickup", 0, 0), ("request", 2, 1), ("trips", 2, 1)]
    check("row_counts", expected, **tables)


def test_typical_week_includes_weekday_without_messages_when_wait_spans_midnight(check):
    messages = log(
        *[(1, "PKP", t("00:01:30"), 179, 1)] * 3, (2, "ETA", t("12:00", 14), 5, None)
    )
    expected = [(1, 0, 1, 3, 60, 60, 1.5), (7, 1_439, 1, 3, 120, 120, None)]
    check("typical_week", expected, ride_messages=messages)


def test_frequent_pickup_points_excludes_rare_and_out_of_bounds_points(check):
    counts = {1: 1_496, 2: 3, 3: 1, None: 900}
    messages = pickups(
        *((t("08:00"), 5, zone) for zone, n in counts.items() for _ in range(n))
    )
    expected = [(*point(1), 1, 1_496), (*point(2), 2, 3)]
    check("frequent_pickup_points", expected, ride_messages=messages)


def test_hotspots_connect_diagonally_but_not_across_sparse_tiles_or_grid_edge(check):
    waits_by_tile = {
        199: [10, 10],
        200: [10, 20],
        401: [30, 40, 50],
        402: [9],
        403: [5, 5],
    }
    rides = [(tile, wait) for tile in waits_by_tile for wait in waits_by_tile[tile]]
    messages = [
        (i, i, t("08:00"), *point(tile, 200), wait, "PKP")
        for i, (tile, wait) in enumerate(rides)
    ]
    expected = [
        (199, 2, 199, 1, 2, 10),
        (200, 2, 200, 2, 5, 30),
        (401, 3, 200, 2, 5, 30),
        (403, 2, 403, 1, 2, 5),
    ]
    check("pickup_hotspots", expected, ride_messages=messages)


def test_slow_incidents_connect_adjacent_zones_and_hours_but_not_diagonals(check):
    ts_8am, ts_9am = t("08:00"), t("09:00")
    connected_rides = [
        (ts_8am, 500, 21),
        (ts_9am, 500, 21),
        (ts_9am, 500, 20),
        (ts_9am, 402, 20),
    ]
    messages = pickups(
        *connected_rides, (ts_8am, 500, 0), (ts_8am, 450, 1), (ts_9am, 500, 19)
    )
    expected = [
        (ts_8am, 0, 1, ts_8am, 0, 1, 1),
        (ts_8am, 21, 1, ts_8am, 21, 3, 4),
        (ts_9am, 19, 1, ts_9am, 19, 1, 1),
        (ts_9am, 20, 2, ts_8am, 21, 3, 4),
        (ts_9am, 21, 1, ts_8am, 21, 3, 4),
    ]
    check("slow_incidents", expected, ride_messages=messages)


def test_zone_car_balance_resets_at_midnight(check):
    taxi_trips = trips(
        (t("22:10"), t("22:10"), 1, 1),
        (t("22:20"), t("22:19"), 1, 1),
        (t("23:10"), None, 1, 1),
        (t("23:50"), t("00:10", 8), None, 1),
    )
    expected = [
        (1, t("22:00"), 2, 1, -1, -1),
        (1, t("23:00"), 1, 0, -1, -2),
        (1, t("00:00", 8), 0, 1, 1, 1),
    ]
    check("zone_car_balance", expected, taxi_trips=taxi_trips)


def test_zone_drive_times_prefers_fastest_path_then_fewest_hops(check):
    edges = [(1, 2, 100), (1, 2, 101), (2, 3, 50), (1, 3, 900), (3, 4, 10), (2, 4, 60)]
    edges += [(4, 1, 0), (4, 4, 9), (4, None, 9)]
    taxi_trips = trips(
        *(
            (t("08:00"), t("08:00") + timedelta(seconds=s), src, dst)
            for src, dst, s in edges
        )
    )
    expected = [
        (1, 2, 2, 100.5, 100.9, 100.5, 1),
        (1, 3, 1, 900, 900, 150.5, 2),
        (1, 4, 0, None, None, 160.5, 2),
        (2, 3, 1, 50, 50, 50, 1),
        (2, 4, 1, 60, 60, 60, 1),
        (3, 4, 1, 10, 10, 10, 1),
    ]
    check("zone_drive_times", expected, taxi_trips=taxi_trips)


def test_pickup_is_slow_when_90_percent_of_peer_waits_are_strictly_shorter(
    check, monkeypatch
):
    monkeypatch.setattr(promises, "_WAITS_PER_PAGE", 2)
    history = pickups(
        *((t("08:30", 1), wait, 1) for wait in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9])
    )
    live_pickups = [(t("08:00"), wait, 1) for wait in [1, 2, 2.5, 8, 9, 99]]
    live_pickups += [(t("09:00"), 99, 1), (t("08:00"), 99, None)]
    records = topic(*((t("10:00"), 7, "PKP", *pickup) for pickup in live_pickups))
    expected = [
        (0, 7, 1, 1, 10, 0.0, False),
        (1, 7, 1, 2, 10, 0.1, False),
        (2, 7, 1, 2.5, 10, 0.3, False),
        (3, 7, 1, 8, 10, 0.8, False),
        (4, 7, 1, 9, 10, 0.9, True),
        (5, 7, 1, 99, 10, 1.0, True),
        (6, 7, 1, 99, 0, None, False),
    ]
    check("stream_slow_pickups", expected, ride_messages=history, topic_records=records)


def test_live_view_reconciliation_counts_missed_rides_and_false_positives(check):
    records = topic(
        (t("08:00:10"), 1, "REQ", t("08:00:10"), 100, 1),
        (t("08:00:20"), 2, "REQ", t("08:00:20"), 50, 1),
        (t("08:00:30"), 3, "REQ", t("08:00:30"), 30, 1),
        (t("08:01:00"), 2, "PKP", t("08:01:30"), 30.9, 2),
        (t("08:05:00"), 1, "PKP", t("08:02:00"), 110, 1),
    )
    expected = [
        (t("08:00"), 1, 3, 1, 0, 0, 1, 60, 60),
        (t("08:00"), 2, 0, 1, 1, 0, 0, None, 30),
        (t("08:01"), 1, 2, 0, 0, 1, 1, 65, None),
        (t("08:05"), 1, 1, 0, 0, 0, 1, 30, None),
    ]
    check("live_view_reconciliation", expected, topic_records=records)


def test_ride_counts_as_bootstrapped_from_log_until_pickup(check):
    before = t("00:05:00", 22)
    after = t("00:05:01", 22)
    messages = log(
        (1, "REQ", before, 10, 1),
        (2, "REQ", before, 20, None),
        (3, "REQ", after, 30, 1),
        (1, "PKP", before, 10, 1),
        (1, "ETA", after, 40, 1),
        (2, "ETA", before, 50, 1),
    )
    expected = [("end", 1, 3, 40, 48.0, 1), ("start", 1, 1, 10, 10, 1)]
    check("live_start_from_log", expected, ride_messages=messages * 2)
