"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import TYPE_NAMES
from ridewait.functions.times import epoch_micros
from ridewait.operators.parsing import extract_log_messages, parse_log_lines, with_zone
from ridewait.session import cached, short_lived_results, task_count
from ridewait.sources.folders import FileSystem
from ridewait.sources.stores import AppendTable, PendingSnapshot, SnapshotStore

ARRIVAL_ORDER = ("arrival", "record_no")
MESSAGE_COLUMNS = (*ARRIVAL_ORDER, "ride_id", "ts", "zone", "wait_time", "msg_type")
QUARANTINE_SCHEMA = "record_no bigint, payload string, reason string"

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that consume topic records and store their tables under ``folder``.

    Results are independent of micro-batch boundaries. A batch retried after a crash is applied
    exactly once, and a restarted job resumes from its checkpoint.
    """

    # Message types to process. None passes every record through with its rejection ``reason``.
    message_types: ClassVar[Sequence[str] | None] = tuple(TYPE_NAMES)
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = CITY_GRID
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.grid = grid
        self._files = FileSystem(spark, folder)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        """Apply streaming transformations to parsed records that have ``zone`` and ``arrival``."""
        return parsed.select(*MESSAGE_COLUMNS)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse topic records into the input rows for :meth:`process`."""
        if self.message_types is None:
            parsed = parse_log_lines(records, "payload")
        else:
            parsed = extract_log_messages(records, self.message_types, "payload")
        enriched = with_zone(parsed, self.grid)
        return self.prepare(enriched.withColumn("arrival", epoch_micros("arrived_at")))

    def start(
        self, records: DataFrame, checkpoint: str, interval: str = "1 second"
    ) -> StreamingQuery:
        """Start a streaming query that triggers every ``interval`` until it is stopped."""
        return self._start(records, checkpoint, processingTime=interval)

    def catch_up(self, records: DataFrame, checkpoint: str) -> None:
        """Process all records available since the last run, then stop."""
        self._start(records, checkpoint, availableNow=True).awaitTermination()

    def _start(
        self, records: DataFrame, checkpoint: str, **trigger: str | bool
    ) -> StreamingQuery:
        writer = (
            self.parse(records)
            .writeStream.foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        settings = {
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
            **self.settings,
        }
        with _QUERY_START_LOCK, _session_settings(records.sparkSession, settings):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint
            )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Verify that this query owns the output directory, then process the batch.

        Batch IDs are scoped to a checkpoint, so the directory is tied to a single query ID.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marker_path = f"{self.folder}/_query-{query_id}"
        if not self._files.exists(marker_path):
            if batch_id > 0 or self._files.names(self.folder, "_query-"):
                raise RuntimeError(
                    f"{self.folder} and this checkpoint do not belong together"
                )
            self._files.write_text(marker_path, "")
        with short_lived_results():
            self.process(batch, batch_id)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a static table in the job's directory for all batches of this run to read."""
        store = SnapshotStore(
            self.spark, f"{self.folder}/{name}", {name: df.schema.toDDL()}
        )
        with store.new_version() as pending:
            pending.write(name, df)
        return store.read(name)

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)


class SnapshotJob(StreamJob):
    """Base class for jobs whose state is a set of tables replaced on every micro-batch.

    Statistics over open rides require retractions, which streaming aggregations do not support.
    State is therefore stored in plain tables, and a batch query merges it with the new rows to
    produce the next version. A batch's cost scales with the state plus the new rows, and it runs
    entirely in the JVM.
    """

    tables: ClassVar[Mapping[str, str]]

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = CITY_GRID
    ) -> None:
        super().__init__(spark, folder, grid)
        self.state = SnapshotStore(spark, f"{folder}/state", self.tables)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.version() < batch_id:
            with self.state.new_version(batch_id) as pending:
                self.advance(batch, pending)

    @abstractmethod
    def advance(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        """Write the next version of every state table. The batch may be empty."""

    def committed(self, output: AppendTable) -> DataFrame:
        """Return the rows of ``output`` from batches whose state has been committed."""
        return (
            output.read_batches()
            .where(F.col("batch") <= self.state.version())
            .drop("batch")
        )


class AppendOnlyJob(StreamJob):
    """Base class for jobs that append each prepared micro-batch to the ``output`` table."""

    output: ClassVar[str]
    schema: ClassVar[str]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table(self.output, self.schema).append(batch_id, batch)

    def result(self) -> DataFrame:
        return self._table(self.output, self.schema).read()


class StatefulAggregationJob(StreamJob):
    """Base class for jobs that keep per-key aggregates in Spark's state store indefinitely.

    The streaming aggregation partially aggregates hot keys before the shuffle, and a batch reads
    and writes only the keys it contains. There is no watermark, so late data is never dropped.
    """

    # Whether to pass a batch's input rows along with the aggregates. This requires a second scan.
    needs_rows: ClassVar[bool] = True
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate the stream of prepared rows by key, with bounded state per key."""

    @abstractmethod
    def record(self, df: DataFrame, aggregates: DataFrame, batch_id: int) -> None:
        """Write a batch's output from its rows and the already updated aggregates of their keys."""

    def parse(self, records: DataFrame) -> DataFrame:
        df = super().parse(records)
        aggregates = self.summarise(df).select(F.struct("*").alias("summary"))
        if not self.needs_rows:
            return aggregates.withColumn("row", F.lit(None).cast(df.schema))
        return aggregates.unionByName(df.select(F.struct("*").alias("row")), True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # State is committed only once the whole batch is evaluated, so count it even on retry.
            if batch.count():
                inputs = (
                    batch.where(F.isnotnull(c)).select(f"{c}.*")
                    for c in ("row", "summary")
                )
                self.record(*inputs, batch_id)


def current_batch_id(spark: SparkSession) -> Column:
    """Return the micro-batch ID as a column for streaming queries. It is stable across retries.

    Spark has no built-in function for the ID but sets it as a task-local property, so a scalar
    subquery reads it once per batch.
    """
    batch_id_udf = F.udf(
        lambda: int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
        "bigint",
    )
    return spark.range(1, numPartitions=1).select(batch_id_udf()).scalar()


def get_affected_partitions(batch: DataFrame, partition_col: Column) -> list[int]:
    """Collect a batch's distinct partition values. Their count must not grow with batch size."""
    return batch.agg(F.collect_set(partition_col)).first()[0]


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the context keeps the overrides."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
