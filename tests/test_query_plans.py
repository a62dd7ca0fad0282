"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from ridewait.operators.parsing import filter_accepted, parse_log_lines, with_zone
from ridewait.operators.rides import filter_in_grid
from ridewait.plans.catalog import query_catalog
from ridewait.primitives import ordered
from ridewait.session import materialize
from ridewait.sources.tables import read_table

LAZY_QUERIES = [
    name
    for name, query in query_catalog().items()
    if query.__module__.split(".")[-2] in ("quality", "waits")
]


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(query_name):
        query_catalog()[query_name](spark, data_dirs["rough"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["typical_day", "typical_week", *LAZY_QUERIES])
def test_plan_has_no_cross_joins_nested_loops_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


def test_typical_day_scans_only_pickups_and_aggregates_before_explode(plan_of):
    plan = plan_of("typical_day")
    assert (
        "EqualTo(msg_type,PKP)" in plan
        and "seq" not in re.search("ReadSchema.*", plan)[0]
    )
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Generate)", plan, re.MULTILINE
    )
    assert operators[:2] == ["HashAggregate", "Exchange"]


def test_as_of_filter_is_pushed_down(plan_of):
    assert "LessThan(ts,2013-01-22T00:05:01)" in plan_of("open_rides_as_of")


@pytest.mark.parametrize(
    "name", ["assign_ride_ids", "build_message_log", "request_pickup_files"]
)
def test_date_filter_is_pushed_down_to_trips_scan(plan_of, monkeypatch, name):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(ordered, "materialize", explain_and_materialize)
    pushed_filters = re.search("PushedFilters.*", plan_of(name))[0]
    assert "GreaterThan(pickup_datetime,2013-01-07 00:00:00)" in pushed_filters
    assert "LessThanOrEqual(pickup_datetime,2013-01-07 23:59:59)" in pushed_filters


def test_longest_waits_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("longest_waits")


def test_filters_do_not_reparse_lines(spark, data_dirs, capsys):
    lines_df = read_table(spark, data_dirs["rough"], "log_lines")
    filter_in_grid(with_zone(filter_accepted(parse_log_lines(lines_df)))).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("split(") == 1
