"""Helpers for binding intermediate values, within a column expression or as temporary columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every array element inside a
    higher-order function.
    """
    return F.get(F.transform(F.array(value), body), 0)
