"""Jobs that ingest the topic into a typed table, an hourly archive or a deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, TYPE_NAMES, is_type, type_rank
from ridewait.operators.parsing import filter_accepted, is_rejected
from ridewait.schemas import LOG_FIELDS, MESSAGES_SCHEMA, PART_FIELDS
from ridewait.session import cached
from ridewait.sources.archive import (
    ARCHIVE_PARTITION_COLUMNS,
    append_to_archive,
    scan_archive,
)
from ridewait.streaming.base import (
    ARRIVAL_ORDER,
    QUARANTINE_SCHEMA,
    AppendOnlyJob,
    StatefulAggregationJob,
    StreamJob,
    current_batch_id,
)

_NUMBERED_MESSAGES_SCHEMA = f"record_no bigint, {MESSAGES_SCHEMA}"


class MessageTable(AppendOnlyJob):
    """Appends each message's ride, type, zone and ETA to ``messages``. Pickups have a null ETA."""

    output = "messages"
    schema = "record_no bigint, ride_id bigint, msg_type string, zone int, eta double"

    def prepare(self, parsed: DataFrame) -> DataFrame:
        eta = F.when(~is_type(PICKUP), F.col("wait_time")).alias("eta")
        return parsed.select("record_no", "ride_id", "msg_type", "zone", eta)


class HourlyArchiver(StreamJob):
    """Writes messages to ``archive``, partitioned by event-time hour, however late they arrive.

    Intended to be run periodically with :meth:`catch_up`.
    """

    message_types = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.archive = f"{folder}/archive"
        self._files.make_folder(self.archive)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        payload = F.when(is_rejected(), F.col("payload")).alias("payload")
        return parsed.select("record_no", *LOG_FIELDS, "reason", payload)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_records = batch.where(is_rejected())
            if rejected_records.count():
                self.quarantine.append(batch_id, rejected_records)
            append_to_archive(
                filter_accepted(batch).drop("payload"), self.archive, batch_id
            )

    def result(self) -> DataFrame:
        archived = scan_archive(self.spark, self.archive, _NUMBERED_MESSAGES_SCHEMA)
        return archived.select("record_no", *ARCHIVE_PARTITION_COLUMNS, *LOG_FIELDS)


class Deduplicator(StatefulAggregationJob):
    """Deduplicates messages into the ``clean`` table, keeping the first, with no time limit.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state tracks
    the batch ID and arrival order of each message's first occurrence, and only that batch emits it.
    """

    needs_rows = False

    def prepare(self, parsed: DataFrame) -> DataFrame:
        return parsed.select(*ARRIVAL_ORDER, *LOG_FIELDS)

    def summarise(self, df: DataFrame) -> DataFrame:
        with_batch_id = df.withColumn("batch_id", current_batch_id(df.sparkSession))
        first_occurrence = F.min(F.struct("batch_id", *ARRIVAL_ORDER)).alias("first")
        # Encode the message type as an integer to save space in sorts and in the state store.
        rank = type_rank(F.col("msg_type")).cast("int").alias("type_rank")
        return with_batch_id.groupBy("seq", *PART_FIELDS, rank).agg(first_occurrence)

    def record(self, df: DataFrame, aggregates: DataFrame, batch_id: int) -> None:
        is_new = F.col("first.batch_id") == batch_id
        msg_type = F.element_at(F.lit(list(TYPE_NAMES)), F.col("type_rank")).alias(
            "msg_type"
        )
        new_messages = aggregates.where(is_new).select(
            "first.record_no", "seq", *PART_FIELDS, msg_type
        )
        self._table("clean", _NUMBERED_MESSAGES_SCHEMA).append(batch_id, new_messages)

    def result(self) -> DataFrame:
        return self._table("clean", _NUMBERED_MESSAGES_SCHEMA).read()
