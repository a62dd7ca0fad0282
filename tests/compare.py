"""Helpers for comparing Spark results against DuckDB."""

from collections.abc import Callable

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ridewait.plans.definitions import load_sql_definitions, with_shared_ctes
from ridewait.sources.tables import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the shared CTEs of the query definitions in scope."""
    return (
        connect_duckdb(data_dir).sql(with_shared_ctes(sql)).to_arrow_table().to_pandas()
    )


def join_with_sql_result(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, sql: str
) -> pd.DataFrame:
    """Join the results of ``query`` and ``sql`` on their shared columns, asserting a 1:1 match."""
    actual = query(spark, data_dir).toArrow().to_pandas()
    joined = actual.merge(
        run_sql(data_dir, sql), how="outer", validate="1:1", indicator=True
    )
    assert set(joined.pop("_merge")) == {"both"}
    return joined


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the SQL definition of query ``name`` run on ``data_dir``."""
    assert_same_table(
        actual,
        connect_duckdb(data_dir).sql(load_sql_definitions()[name]).to_arrow_table(),
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_table = actual.toArrow().cast(expected.schema)
    assert actual_table.num_rows == expected.num_rows
    actual_table = _sort_table(actual_table)
    expected = _sort_table(expected)
    for name, left, right in zip(
        actual_table.column_names, actual_table.columns, expected.columns
    ):
        _assert_same_values(left.combine_chunks(), right.combine_chunks(), name)


def _assert_same_values(left: pa.Array, right: pa.Array, name: str) -> None:
    assert left.is_null().equals(right.is_null()), name
    if pa.types.is_floating(left.type):
        numpy_arrays = (array.to_numpy(zero_copy_only=False) for array in (left, right))
        np.testing.assert_allclose(*numpy_arrays, rtol=1e-9, atol=1e-9, err_msg=name)
    elif pa.types.is_list(left.type):
        assert left.value_lengths().equals(right.value_lengths()), name
        _assert_same_values(left.flatten(), right.flatten(), name)
    elif pa.types.is_struct(left.type):
        for fields in zip(left.flatten(), right.flatten()):
            _assert_same_values(*fields, name)
    else:
        assert left.equals(right), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the scalar columns, with floats last so that rounding cannot change the order."""
    scalar_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
