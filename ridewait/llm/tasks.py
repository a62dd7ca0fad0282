"""Run NumPy code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import ridewait
from ridewait.session import new_workspace_path
from ridewait.sources.folders import FileSystem

Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**17

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``.

    Batches of full documents are large and allocated off-heap, so they are capped at 8 MB unless
    the session already sets a limit.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    send_package(spark.sparkContext)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``slice_bytes`` of ``text`` each."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def slice_batches(
    batches: Batches, slice_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``slice_bytes`` of ``column``, not counting each one's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def build_result_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray | None = None,
    **results: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Drop ``text`` from a batch, select ``row_indices`` if given, and append ``results`` columns."""
    passthrough = batch.drop_columns("text")
    passthrough = passthrough if row_indices is None else passthrough.take(row_indices)
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | results
    )


@lru_cache(maxsize=1)
def send_package(sc: SparkContext) -> None:
    """Ship this package to the executors, unless it was loaded from an archive they already have."""
    root = Path(ridewait.__file__).parent
    if not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_workspace_path(spark)}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
