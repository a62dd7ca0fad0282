"""Tests that query results match their reference SQL definitions, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ridewait.plans.catalog import query_catalog
from ridewait.plans.definitions import load_sql_definitions
from ridewait.primitives import quantiles, skew
from tests.compare import assert_matches_definition

QUERIES = query_catalog()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons in a thread pool, since small queries mostly wait on Spark."""

    def compare(name, data):
        assert_matches_definition(
            QUERIES[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", load_sql_definitions())
@pytest.mark.parametrize("data", ["rough", "sf0.01", "empty"])
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_trips",
        "eta_accuracy",
        "live_zone_job",
        "queue_at_request",
        "ride_log_audit",
        "stream_overdue_alerts",
        "stream_request_pickup_match",
        "wait_cube",
    ],
)
def test_large_data_code_paths_match_sql_definition(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)
    assert_matches_definition(
        QUERIES[name](spark, data_dirs["rough"]), name, data_dirs["rough"]
    )


@pytest.mark.parametrize("column", ["zone", "ride_count", "p90_eta"])
def test_comparison_detects_small_error_in_one_cell(spark, data_dirs, column):
    cells_df = QUERIES["typical_day"](spark, data_dirs["rough"])
    error = F.expr("int(time_bucket = 1439 AND zone = 267)") * (
        1e-4 if column == "p90_eta" else 1
    )
    with pytest.raises(AssertionError, match=column):
        perturbed_df = cells_df.withColumn(column, F.col(column) + error)
        assert_matches_definition(perturbed_df, "typical_day", data_dirs["rough"])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - load_sql_definitions().keys()))
def test_queries_without_sql_definition_handle_empty_tables(spark, data_dirs, name):
    zone_hours_per_week = 400 * 168
    expected = zone_hours_per_week if name == "demand_forecast" else 0
    assert QUERIES[name](spark, data_dirs["empty"]).toArrow().num_rows == expected
