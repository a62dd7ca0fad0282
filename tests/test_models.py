"""Tests that the models outperform naive baselines on held-out rides, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from ridewait.models.rhythms import cluster_hourly_profiles
from ridewait.plans.forecasts import queries
from tests.compare import join_with_sql_result, to_sorted_tuples, run_sql
from tests.rough_data import generate_edge_case_tables, write_tables
from tests.samples import parse_ts, table

parametrize_supplied_datasets = pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])

TRAINING_WAITS_SQL = "SELECT wait_time FROM zoned_rides WHERE ts < '2013-01-22'"
# Maps each model to the SQL for the rows it must score and the name of its prediction column.
GROUND_TRUTH_QUERIES = {
    queries.wait_time_model: (
        """
        SELECT ride_id, zone, wait_time AS actual_wait
        FROM zoned_rides WHERE start_ts >= '2013-01-22'
        """,
        "predicted_wait",
    ),
    queries.wait_p90_model: (
        """
        SELECT z::INTEGER AS zone, h::INTEGER AS hour_of_day, count(ride_id) AS train_count
        FROM (FROM range(400) zones (z), range(24) hours (h))
        LEFT JOIN zoned_rides ON zone = z AND hour(start_ts) = h AND ts < '2013-01-22'
        GROUP BY z, h
        """,
        "promised_wait",
    ),
    queries.eta_correction_model: (
        """
        SELECT record_no, ride_id, wait_time AS reported_eta, date_diff(
            'second', ts, min(ts) FILTER (msg_type = 'PKP') OVER (PARTITION BY ride_id)
        ) AS real_eta
        FROM topic_messages QUALIFY msg_type <> 'PKP'
        """,
        "corrected_eta",
    ),
    queries.no_pickup_risk: (
        """
        SELECT ride_id, ts AS request_ts,
               ride_id NOT IN (SELECT ride_id FROM served_rides) AS no_pickup
        FROM requests WHERE ts >= '2013-01-22'
        """,
        "risk",
    ),
    queries.demand_forecast: (
        """
        WITH hourly AS (
            SELECT zone AS z, date_trunc('hour', ts) AS h, count(*) AS n FROM requests GROUP BY ALL
        ), week AS (
            SELECT z::INTEGER AS zone, TIMESTAMP '2013-01-22' + to_hours(h) AS hour_start
            FROM range(400) zones (z), range(168) hours (h)
        )
        SELECT week.*, coalesce(now.n, 0) AS actual_requests, coalesce(past.n, 0) AS week_before
        FROM week
        LEFT JOIN hourly now ON now.z = zone AND now.h = hour_start
        LEFT JOIN hourly past ON past.z = zone AND past.h = hour_start - INTERVAL 7 DAY
        """,
        "forecast_requests",
    ),
}


def load_ground_truth(spark, model, data_dir):
    sql, prediction_col = GROUND_TRUTH_QUERIES[model]
    predictions = join_with_sql_result(spark, model, data_dir, sql)
    assert (
        predictions[prediction_col]
        .between(0, 1 if prediction_col == "risk" else 1e9)
        .all()
    )
    return predictions


@pytest.mark.parametrize("model", GROUND_TRUTH_QUERIES)
def test_every_edge_case_row_has_valid_prediction(spark, data_dirs, model):
    load_ground_truth(spark, model, data_dirs["rough"])


@parametrize_supplied_datasets
def test_wait_time_model_outperforms_median_baseline(spark, data_dirs, data):
    rides = load_ground_truth(spark, queries.wait_time_model, data_dirs[data])
    median = run_sql(data_dirs[data], TRAINING_WAITS_SQL).wait_time.median()
    mae, baseline_mae = (
        abs(rides.actual_wait - p).mean() for p in (rides.predicted_wait, median)
    )
    assert mae <= 0.97 * baseline_mae


@parametrize_supplied_datasets
def test_p90_model_is_calibrated_and_outperforms_global_p90(spark, data_dirs, data):
    holdout_sql = """
        SELECT zone, hour(start_ts) AS hour_of_day, wait_time
        FROM zoned_rides WHERE start_ts >= '2013-01-22'
    """
    predictions = load_ground_truth(spark, queries.wait_p90_model, data_dirs[data])
    rides = run_sql(data_dirs[data], holdout_sql).merge(predictions)

    def pinball_loss(prediction):
        residuals = rides.wait_time - prediction
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    global_p90 = run_sql(data_dirs[data], TRAINING_WAITS_SQL).wait_time.quantile(0.9)
    assert 0.85 <= (rides.wait_time <= rides.promised_wait).mean() <= 0.95
    assert pinball_loss(rides.promised_wait) <= 0.95 * pinball_loss(global_p90)


@parametrize_supplied_datasets
def test_corrected_etas_outperform_reported_etas(spark, data_dirs, data):
    etas = load_ground_truth(spark, queries.eta_correction_model, data_dirs[data])
    etas = etas[(etas.reported_eta <= 900) & (etas.real_eta >= 0)]
    mae = (
        etas[["corrected_eta", "reported_eta"]].sub(etas.real_eta, axis=0).abs().mean()
    )
    assert mae.corrected_eta <= 0.9 * mae.reported_eta


def test_no_pickup_risk_meets_minimum_auc(spark, data_dirs):
    rides = load_ground_truth(spark, queries.no_pickup_risk, data_dirs["sf0.1"])
    rides = rides[rides.request_ts < "2013-01-28"]
    unserved_risk = rides.risk[rides.no_pickup].to_numpy()
    served_risk = rides.risk[~rides.no_pickup].to_numpy()
    assert min(len(unserved_risk), len(served_risk)) >= 100
    assert (np.sign(unserved_risk[:, None] - served_risk).mean() + 1) / 2 >= 0.65


@parametrize_supplied_datasets
def test_demand_forecast_outperforms_seasonal_naive_baseline(spark, data_dirs, data):
    hourly_demand = load_ground_truth(spark, queries.demand_forecast, data_dirs[data])
    model_error, baseline_error = (
        np.linalg.norm(hourly_demand.actual_requests - forecast)
        for forecast in (hourly_demand.forecast_requests, hourly_demand.week_before)
    )
    assert model_error <= 0.85 * baseline_error
    assert hourly_demand.forecast_requests.sum() == pytest.approx(
        hourly_demand.actual_requests.sum(), rel=0.15
    )


def test_demand_forecast_total_is_independent_of_training_data_age(spark, data_dirs):
    february_total, april_total = (
        queries.demand_forecast(spark, data_dirs["sf0.01"], split_date)
        .groupBy()
        .sum()
        .first()[-1]
        for split_date in (date(2013, 2, 4), date(2013, 4, 1))
    )
    assert february_total > 0 and april_total == pytest.approx(february_total)


@pytest.mark.parametrize(
    "model", [m for m in GROUND_TRUTH_QUERIES if m is not queries.eta_correction_model]
)
def test_holdout_rides_do_not_leak_into_predictions(spark, data_dirs, tmp_path, model):
    tables = generate_edge_case_tables()
    for seq in range(2**50, 2**50 + 300):
        ride = (seq // 2, parse_ts("2013-01-24 08:00"), -73.98, 40.75, 5_000)
        tables["ride_messages"].append((seq, *ride, "PKP" if seq % 4 == 0 else "REQ"))
    prediction_col = GROUND_TRUTH_QUERIES[model][1]
    before, after = (
        model(spark, data_dir).drop("actual_requests").toArrow().to_pandas()
        for data_dir in (data_dirs["rough"], write_tables(tmp_path, tables))
    )
    joined = before.merge(after.rename(columns={prediction_col: "after"}))
    assert len(joined) == len(before)
    np.testing.assert_allclose(joined[prediction_col], joined["after"], rtol=1e-6)


@pytest.mark.parametrize("data", ["rough", "sf0.01", "sf0.1"])
def test_zones_are_assigned_to_nearest_centroid(spark, data_dirs, data):
    rides = run_sql(
        data_dirs[data], "SELECT zone, hour(ts) AS hour_of_day FROM zoned_rides"
    )
    counts = pd.crosstab(rides.zone, rides.hour_of_day)
    counts = counts[counts.sum(axis=1) >= 5]
    zones = (
        queries.zone_rhythm_clusters(spark, data_dirs[data]).orderBy("zone").toPandas()
    )
    assert zones.zone.tolist() == counts.index.tolist()
    assert zones.ride_count.tolist() == counts.sum(axis=1).tolist()
    assert zones.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    assert zones.cluster_id.equals(zones.groupby("cluster_id").zone.transform("min"))

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    centroids = pd.DataFrame(profiles).groupby(zones.cluster_id).mean()
    distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        range(len(zones)), centroids.index.get_indexer(zones.cluster_id)
    ]
    assert len(centroids) == 4
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.95 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    zones = [(5, [1.0, 0.0]), (3, [0.5, 0.5]), (9, [1.0, 0.0])]
    clusters_df = cluster_hourly_profiles(
        table(spark, "zone int, rhythm array<double>", zones)
    )
    assert to_sorted_tuples(clusters_df) == [(3, 3), (5, 5), (9, 5)]
