"""Test gap filling, staging points and rebalancing against brute-force implementations."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest

from ridewait.kernels.transport import plan_moves
from ridewait.operators import fleet
from ridewait.plans.places.queries import (
    fill_profile_gaps,
    fleet_rebalancing,
    staging_points,
    zone_drive_times,
)
from tests.compare import to_sorted_tuples, run_sql
from tests.samples import table

parametrize_datasets = pytest.mark.parametrize("data", ["rough", "sf0.01"])


def steps_between(zone, other):
    return abs(zone // 20 - other // 20) + abs(zone % 20 - other % 20)


@parametrize_datasets
def test_gap_filling_matches_breadth_first_fill(spark, data_dirs, data):
    observed_sql = """
        SELECT time_bucket // 15 AS quarter_hour, zone, avg(eta) AS avg_eta
        FROM remaining_waits WHERE source_table = 'archive_lines' GROUP BY ALL
    """
    zones = range(400)
    neighbours = {
        zone: {other for other in zones if steps_between(zone, other) == 1}
        for zone in zones
    }
    expected = []
    for quarter_hour, cells in run_sql(data_dirs[data], observed_sql).groupby(
        "quarter_hour"
    ):
        known, frontier, distance = {}, dict(zip(cells.zone, cells.avg_eta)), 0
        while frontier:
            expected += [
                (quarter_hour, zone, value, distance)
                for zone, value in frontier.items()
            ]
            known |= frontier
            unfilled = {n for zone in frontier for n in neighbours[zone]} - known.keys()
            frontier = {
                zone: np.mean([known[n] for n in neighbours[zone] & known.keys()])
                for zone in unfilled
            }
            distance += 1
    np.testing.assert_allclose(
        to_sorted_tuples(fill_profile_gaps(spark, data_dirs[data])), sorted(expected)
    )


@parametrize_datasets
def test_staging_points_match_ten_kmeans_iterations(spark, data_dirs, data):
    rides = run_sql(
        data_dirs[data], "SELECT zone, longitude, latitude, wait_time FROM zoned_rides"
    )
    points = rides[["longitude", "latitude"]]
    ride_counts = Counter(rides.zone)
    busiest_zones = sorted(
        sorted(ride_counts, key=lambda zone: (-ride_counts[zone], zone))[:16]
    )
    centroids = points.groupby(rides.zone).mean().loc[busiest_zones]

    def assign_clusters():
        offsets_km = (points.to_numpy()[:, None] - centroids.to_numpy()) * [84, 111]
        return centroids.index[np.linalg.norm(offsets_km, axis=2).argmin(axis=1)]

    for _ in range(10):
        centroids.update(points.groupby(assign_clusters()).mean())
    cluster_stats = rides.wait_time.groupby(assign_clusters()).agg(["size", "mean"])
    expected = centroids.join(cluster_stats).fillna({"size": 0}).reset_index()
    actual = staging_points(spark, data_dirs[data]).orderBy("centre_id").toPandas()
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_empty_cluster_keeps_its_centroid(spark):
    schema = "zone int, longitude double, latitude double, wait_time double"
    same_point_df = table(spark, schema, [(9, 1.0, 2.0, 30), (4, 1.0, 2.0, 10)])
    assert to_sorted_tuples(fleet.staging_points(same_point_df, iterations=1)) == [
        (4, 1.0, 2.0, 2, 20.0),
        (9, 1.0, 2.0, 0, None),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_plan_moves_matches_brute_force_minimum_cost(seed):
    rng = Random(seed)
    zones = rng.sample(range(400), 8)
    supply = rng.choices(zones[:4], k=6)
    demand = rng.choices(zones[4:], k=6)
    balance = Counter(supply)
    balance.subtract(demand)
    moves = plan_moves(
        pd.DataFrame(balance.items(), columns=["zone", "balance"]), num_cols=20
    )
    min_cost = min(
        sum(map(steps_between, supply, assignment))
        for assignment in permutations(demand)
    )
    assert (steps_between(moves.zone, moves.to_zone) * moves.cars).sum() == min_cost


def has_cheaper_reassignment(moves):
    """Return whether reassigning destinations along a cycle of moves reduces total distance."""
    origins, targets = np.array(moves).T
    cost_deltas = (
        steps_between(origins[:, None], targets)
        - steps_between(origins, targets)[:, None]
    )
    path_costs = np.zeros(len(moves), dtype=int)
    for _ in range(len(moves) + 1):
        previous_costs = path_costs
        path_costs = (path_costs[:, None] + cost_deltas).min(axis=0)
        if (path_costs == previous_costs).all():
            return False
    return True


@parametrize_datasets
def test_rebalancing_balances_each_hour_at_minimum_cost(spark, data_dirs, data):
    trips_sql = """
        SELECT hour(p.ts) AS hour_of_day, p.zone AS origin, d.zone AS destination
        FROM events_on_map p JOIN events_on_map d USING (row_id)
        WHERE p.source_table = 'trip_pickups' AND d.source_table = 'trip_dropoffs'
          AND p.zone IS NOT NULL AND d.zone IS NOT NULL
    """
    plans = fleet_rebalancing(spark, data_dirs[data]).collect()
    for hour, hourly_trips in run_sql(data_dirs[data], trips_sql).groupby(
        "hour_of_day"
    ):
        arrivals = Counter(hourly_trips.destination)
        departures = Counter(hourly_trips.origin)
        surplus = Counter()
        received = Counter()
        moves = []
        for plan in (plan for plan in plans if plan.hour_of_day == hour):
            assert plan.to_zones == sorted(set(plan.to_zones))
            assert min(plan.car_counts) > 0 and sum(plan.car_counts) == plan.spare_cars
            surplus[plan.zone] += plan.spare_cars
            received.update(dict(zip(plan.to_zones, plan.car_counts, strict=True)))
            moves += [(plan.zone, target) for target in plan.to_zones]
        assert (surplus, received) == (arrivals - departures, departures - arrivals)
        assert not (moves and has_cheaper_reassignment(moves))


@parametrize_datasets
def test_drive_times_match_floyd_warshall(spark, data_dirs, data):
    edges = run_sql(
        data_dirs[data],
        """
        SELECT a.zone AS tail, b.zone AS head, median(date_diff('second', a.ts, b.ts)) AS seconds
        FROM events_on_map a JOIN events_on_map b USING (row_id)
        WHERE a.source_table = 'trip_pickups' AND b.source_table = 'trip_dropoffs'
          AND a.zone <> b.zone AND a.ts < b.ts
        GROUP BY ALL
        """,
    )
    # Encode cost as 1,000 per half second plus 1 per edge, so it sorts like (seconds, edge count).
    costs = np.full((400, 400), np.inf)
    costs[edges["tail"], edges["head"]] = 2_000 * edges.seconds + 1
    for via_zone in range(400):
        costs = np.minimum(costs, costs[:, [via_zone]] + costs[via_zone])
    np.fill_diagonal(costs, np.inf)

    actual = zone_drive_times(spark, data_dirs[data]).toArrow().to_pandas()
    assert len(actual) == np.isfinite(costs).sum() and (
        actual.drive_count > 0
    ).sum() == len(edges)
    expected = costs[actual.from_zone, actual.to_zone]
    np.testing.assert_array_equal(
        2_000 * actual.fastest_seconds + actual.link_count, expected
    )
