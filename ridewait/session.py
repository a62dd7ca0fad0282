"""Spark session helpers for shared storage, parallelism, checkpointing and caching."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These reduce the fixed overhead of each query and micro-batch without affecting results.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Target row count for a task that sorts or groups narrow rows.
ROWS_PER_TASK = 2**18

_MAX_SCAN_FANOUT = 8
_short_lived_scope: ContextVar[ExitStack | None] = ContextVar(
    "short_lived", default=None
)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is accessible to all executors.

    On a cluster, it must be set in ``spark.checkpoint.dir``. A local session without that setting
    falls back to a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ridewait-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the files of one run."""
    return f"{get_shared_dir(spark)}/ridewait-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Checkpoint deterministic ``rows`` for reuse, or cache them in :func:`short_lived_results`."""
    scope = _short_lived_scope.get()
    return materialize(rows) if scope is None else scope.enter_context(cached(rows))


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Make :func:`materialize_for_reuse` cache instead of checkpoint within the block.

    This keeps micro-batches from leaving checkpoint files behind.
    """
    with ExitStack() as scope:
        scope.callback(_short_lived_scope.reset, _short_lived_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return a partition count that saturates the cluster in a stage that must not be coalesced."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return :func:`task_count`, increased if needed to average at most ``ROWS_PER_TASK`` rows."""
    return max(task_count(spark), -(-rows // ROWS_PER_TASK))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if its splits use at most half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < num_splits <= cores // 2:
        return df
    return df.repartition(min(cores, _MAX_SCAN_FANOUT * num_splits))


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently. If one fails, raise after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    for future in futures:
        future.result()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    row = F.lit(None).cast(f"struct<{schema}>")
    return spark.range(0).select(row.alias("row")).select("row.*").limit(0)
