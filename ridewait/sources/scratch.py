"""Materialize intermediate results as Parquet tables in the shared directory.

Like checkpoints, these tables survive executor loss. They are also compressed, support column
pruning and have a known size, so Spark broadcasts them in a join only if they are small.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridewait.session import new_workspace_path, get_shared_dir
from ridewait.sources.folders import FileSystem

Materializer = Callable[[DataFrame], DataFrame]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that is retained, so downstream results can depend on it."""
    return _round_trip_parquet(rows, new_workspace_path(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    shared_dir = get_shared_dir(spark)
    table_ids = itertools.count()
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        yield lambda rows: _round_trip_parquet(rows, f"{temp_dir}/{next(table_ids)}")


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
