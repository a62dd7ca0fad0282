"""Helpers for building test DataFrames from hand-written rows."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Points in zones 267 and 211, and one outside the grid.
MIDTOWN = (-73.98, 40.75)
UPTOWN = (-73.95, 40.78)
INVALID_LOCATION = (0.0, 0.0)

parse_ts = datetime.fromisoformat


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
