"""Test byte-balanced sharding against a global cumulative sum."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ridewait.llm import definitions, queries
from ridewait.llm.__main__ import main
from ridewait.llm.sharding import assign_shards, with_sizes, write_shards
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shard_boundaries_match_cumulative_sum_with_edge_case_rows(spark, shards):
    rows = EDGE_CASE_ROWS + [
        (doc_id, make_text(doc_id, doc_id % 90)) for doc_id in range(200)
    ]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    sorted_rows = sorted(
        (i is None, i, zlib.crc32(data), len(data) + 16) for i, data in encoded
    )
    total_bytes = sum(row[-1] for row in sorted_rows)
    offset = 0
    shard_counts = Counter()
    expected = []
    for _, doc_id, checksum, size in sorted_rows:
        shard = (2 * offset + size) * shards // (2 * total_bytes)
        expected.append((doc_id, size, checksum, shard, shard_counts[shard]))
        offset += size
        shard_counts[shard] += 1

    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    actual = assign_shards(with_sizes(docs), shards).collect()
    assignments = (
        (row.doc_id, row.size, row.text_crc32, row.shard, row.slot) for row in actual
    )
    assert sort_null_safe(assignments) == sort_null_safe(expected)
    assert_conflicting_columns_preserved(actual)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, tmp_path):
    duplicates_df = spark.range(600, numPartitions=6).selectExpr(
        "1 AS doc_id", "'a' AS text"
    )
    write_shards(duplicates_df, f"{tmp_path}/shards", 4)
    assignments = (
        spark.read.parquet(f"{tmp_path}/shards").select("shard", "slot").collect()
    )
    expected = [(shard, slot) for shard in range(4) for slot in range(150)]
    assert sorted(map(tuple, assignments)) == expected


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    sized_df = with_sizes(documents(spark, []))
    assert assign_shards(sized_df, 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(sized_df, 0)


def test_query_matches_reference_sql_without_python_udfs_or_single_partition(
    spark, data_dirs, capsys
):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dirs['sf0.01']}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(definitions.BALANCED_SHARDS).to_arrow_table()
    actual_df = queries.balanced_shards(spark, data_dirs["sf0.01"])
    assert_same_table(actual_df.select(*expected.column_names), expected)
    actual_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_cli_writes_shard_assignments(spark, data_dirs, tmp_path):
    main(["balanced_shards", data_dirs["sf0.01"], f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").select("shard").distinct().count() == 40
    )
