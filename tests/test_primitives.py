"""Test the scalable windows, joins and aggregates against naive implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridewait.primitives import components, ordered, quantiles, skew
from ridewait.primitives.spans import merge_intervals
from tests.compare import to_sorted_tuples
from tests.samples import table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with unique, sparse ids, about half of which share one key and second."""
    rng = Random(5)
    rows = []
    for row_id in rng.sample(range(-(2**61), 2**61), 3_000):
        key, second = (
            (0, 50) if rng.random() < 0.5 else divmod(rng.randrange(2_000), 100)
        )
        rows.append((key, second, row_id, rng.choice([None, rng.randrange(1_000)])))
    return table(spark, "key int, second bigint, id bigint, value bigint", rows)


def test_slices_preserve_order_and_split_hot_second(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "task_count", lambda _: 8)
    sliced_df = ordered.with_slices(skewed, ["second", "id"]).orderBy("second", "id")
    slice_ids = [row[ordered.SLICE_COL] for row in sliced_df.collect()]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 15


@pytest.mark.parametrize("keys, tasks", [(["key"], 8), ([], 8), (["key"], 4_000)])
@pytest.mark.parametrize("order", [["id"], ["second", "id"]])
def test_running_aggregates_match_window_functions(
    skewed, monkeypatch, keys, tasks, order
):
    monkeypatch.setattr(ordered, "task_count", lambda _: tasks)
    value = F.col("value")
    aggregates = {
        "total": ordered.sum_before(value),
        "record": ordered.max_before(value),
        "previous": ordered.last_before(value),
    }
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        F.zeroifnull(F.sum(value).over(window)).alias("total"),
        F.max(value).over(window).alias("record"),
        F.last(value, ignorenulls=True).over(window).alias("previous"),
    )
    actual_df = ordered.with_running_aggregates(
        ordered.with_slices(skewed, order), keys, order, aggregates
    )
    assert to_sorted_tuples(actual_df.select(*expected_df.columns)) == to_sorted_tuples(
        expected_df
    )


def test_slicing_deduplicates_hot_keys(spark, skewed):
    duplicates_df = table(spark, skewed.schema.toDDL(), [tuple(skewed.first())] * 1_500)
    sliced_df = ordered.with_slices_dedup_hot_keys(skewed.union(duplicates_df), ["id"])
    assert to_sorted_tuples(sliced_df.drop(ordered.SLICE_COL)) == to_sorted_tuples(
        skewed
    )


def test_row_numbers_are_consecutive_in_sort_order(skewed):
    numbered_rows = ordered.number_rows(skewed, ["second", "id"], "number").collect()
    assert [row.number for row in numbered_rows] == list(range(len(numbered_rows)))
    assert [(row.second, row.id) for row in numbered_rows] == to_sorted_tuples(
        skewed.select("second", "id")
    )


def test_split_by_range_keeps_each_row_exactly_once(skewed):
    (bounds,) = ordered.sample_range_bounds(skewed, ["id"], 3)
    splits = [
        to_sorted_tuples(df.select("id"))
        for df in ordered.split_by_range(skewed, "id", bounds)
    ]
    assert sum(splits, []) == to_sorted_tuples(skewed.select("id"))
    assert [len(split) for split in splits] == pytest.approx([1_000] * 3, rel=0.1)


@pytest.mark.parametrize("values_in_memory", [0, 10**6])
def test_percentiles_are_exact_in_memory_and_by_selection(
    spark, monkeypatch, values_in_memory
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", values_in_memory)
    rng = Random(3)
    percentiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    rows = [
        (key, round(rng.expovariate(0.2), rng.choice([0, 1, 6])), rng.choice([1, 1, 4]))
        for key, size in enumerate([1, 2, 2, 3, 11, 21, 2_000])
        for _ in range(size)
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight

    stats_df = quantiles.compute_group_stats(
        table(spark, "key int, value double, weight int", rows),
        ["key"],
        "value",
        weight="weight",
        count="size",
        mean="mean",
        percentiles=percentiles,
        sums={"total": F.col("value") * F.col("weight")},
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, [*percentiles.values()]),
            sum(values),
        )
        for key, values in values_by_key.items()
    ]
    np.testing.assert_allclose(to_sorted_tuples(stats_df), expected)


@pytest.mark.parametrize("hot_key_rows", [100, 10**6])
@pytest.mark.parametrize("how, distinct", [("inner", False), ("left", True)])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, hot_key_rows, how, distinct
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    lookup_df = table(
        spark, "key int, name string", [(key, f"n{key}") for key in range(0, 30, 2)]
    )
    duplicated_df = skewed.union(skewed)
    salted_df = skew.salted_join(
        duplicated_df, lookup_df, "key", row_id="id", how=how, distinct=distinct
    )
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        (skewed if distinct else duplicated_df).join(lookup_df, "key", how)
    )


def test_hot_key_predicate_matches_only_keys_above_threshold(skewed, monkeypatch):
    assert skew.build_hot_key_predicate(skewed, "key") is None
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    hot_df = skewed.where(skew.build_hot_key_predicate(skewed, "key"))
    assert to_sorted_tuples(hot_df.select("key").distinct()) == [(0,)]


def test_merges_overlapping_nested_and_nearby_intervals(spark):
    intervals = [
        (1, 0, 50),
        (1, 5, 6),
        (1, 5, 6),
        (1, 52, 52),
        (1, 55, 60),
        (2, 51, 51),
    ]
    merged_df = merge_intervals(
        table(spark, "key int, first int, last int", intervals),
        ["key"],
        2,
        F.count("*").alias("spans"),
    )
    assert to_sorted_tuples(merged_df) == [
        (1, 0, 52, 4),
        (1, 55, 60, 1),
        (2, 51, 51, 1),
    ]


def test_connected_components_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "IDS_PER_BLOCK", 16)
    monkeypatch.setattr(components, "BLOCKS_PER_MERGE", 8)
    nodes = set(Random(2).sample(range(900), 520))
    offsets = (1, 30)

    expected = {}
    for root in sorted(nodes):
        frontier = {root} - expected.keys()
        while frontier:
            expected |= dict.fromkeys(frontier, root)
            adjacent = {
                node + sign * offset
                for node in frontier
                for offset in offsets
                for sign in (1, -1)
            }
            frontier = (adjacent & nodes) - expected.keys()

    neighbours = F.array(*(F.col("node") + offset for offset in offsets))
    labelled_df = components.with_components(
        table(spark, "node int", zip(nodes)), "node", neighbours
    )
    assert to_sorted_tuples(labelled_df) == sorted(expected.items())
