"""Columns that are too costly to compute twice."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add costly columns through a one-row generator.

    Filters are pushed below a projection by copying its expressions, which would parse a line again
    for every test of a field. They are not pushed below the generator of the columns they read.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
