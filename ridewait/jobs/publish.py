"""Publish stored log lines to a topic without validation, preserving per-ride ordering.

The jobs take rows with a unique ``line_id``, the ``line``, and a ``ride`` as the partition key.
Each commit checkpoints the position in the *source*, so a run resumes where the previous run for
that source stopped, regardless of other data in the topic. By default, a source is identified by a
digest of its lines. Pass an explicit name for a log that is still being appended to.
"""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.times import as_wall_clock, epoch_micros
from ridewait.operators.parsing import drop_header_rows, extract_raw_ride_id
from ridewait.primitives.ordered import (
    sample_range_bounds,
    split_by_range,
    sum_before,
    with_running_aggregates,
    with_slices,
)
from ridewait.schemas import TOPIC_RECORDS_SCHEMA
from ridewait.sources.files import with_log_line
from ridewait.sources.stores import AppendTable, SnapshotStore
from ridewait.sources.topic import write_to_kafka

PUBLISHED_RECORDS = (
    f"{TOPIC_RECORDS_SCHEMA}, shard_offset bigint, source string, line_id bigint"
)


def prepare_raw_lines(lines: DataFrame) -> DataFrame:
    """Drop null and header lines and extract the ride key. Malformed lines are kept."""
    data_lines = drop_header_rows(lines.where(F.isnotnull("line")))
    return data_lines.select("line_id", "line", extract_raw_ride_id().alias("ride"))


def prepare_message_lines(log: DataFrame) -> DataFrame:
    """Serialize typed log messages as lines, using ``seq`` as the ``line_id``."""
    ride = F.col("ride_id").cast("string").alias("ride")
    return with_log_line(log).select(F.col("seq").alias("line_id"), "line", ride)


def publish_to_folder(
    lines: DataFrame,
    topic: str,
    shards: int = 2,
    commits: int = 1,
    source: str | None = None,
) -> DataFrame:
    """Append lines to a topic folder and return all records in the topic.

    Lines are written in ascending ``line_id`` order in ``commits`` atomic batches. Each record
    stores its source and line id, so an interruption cannot lose or duplicate a line. ``record_no``
    is the ``line_id``, offset as needed to come after the existing records.
    """
    table = AppendTable(lines.sparkSession, topic, PUBLISHED_RECORDS)
    state = _TopicState(source or _compute_digest(lines), [0] * shards)
    new_records = table.read()
    for batch in _split_into_ranges(lines, commits):
        state.move_past(new_records)
        new_records = table.append(table.next_batch(), state.records_after(batch))
    return table.read()


def publish_to_kafka(
    lines: DataFrame,
    location: str,
    positions: str,
    commits: int = 1,
    source: str | None = None,
) -> None:
    """Publish lines to Kafka, keyed by ride, in ``commits`` consecutive ``line_id`` ranges.

    After each range, the source position is checkpointed in ``positions``, a per-topic folder.
    Ordering requires one producer per ride, so use more ranges to limit the skew from a stuck ride.
    An interrupted range is resent; the deduplicating streaming job drops the resulting duplicates.
    """
    source_key = quote(source or _compute_digest(lines), safe="")
    checkpoint = SnapshotStore(
        lines.sparkSession, f"{positions}/source={source_key}", {}
    )
    for batch in _split_into_ranges(lines, commits):
        unsent = _filter_after_line(batch, checkpoint.notes().get("last_line"))
        if (last_line := unsent.agg(F.max("line_id")).first()[0]) is None:
            continue
        # Lines with a null ride need no ordering, so salt them across partitions.
        partitioned = unsent.repartition(
            "ride", F.when(F.isnull("ride"), F.col("line_id"))
        )
        sorted_lines = partitioned.sortWithinPartitions("line_id")
        write_to_kafka(sorted_lines, F.col("ride"), _payload(), location)
        with checkpoint.new_version() as version:
            version.notes["last_line"] = last_line


def _compute_digest(lines: DataFrame) -> str:
    count, checksum = lines.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("line_id", "line")))
    ).first()
    return f"{count}-{checksum}"


def _filter_after_line(lines: DataFrame, last_line: int | None) -> DataFrame:
    return lines if last_line is None else lines.where(F.col("line_id") > last_line)


def _payload() -> Column:
    return F.concat("line", F.lit("\n"))


def _split_into_ranges(lines: DataFrame, count: int) -> list[DataFrame]:
    (bounds,) = sample_range_bounds(lines, ["line_id"], count)
    return split_by_range(lines, "line_id", bounds)


@dataclass
class _TopicState:
    """A topic's shard sizes, its last record, and the last line published from one source."""

    source: str
    shard_sizes: list[int]
    last_line: int | None = None
    last_record: int | None = None
    last_arrival: int = 0

    def move_past(self, records: DataFrame) -> None:
        """Update the state with ``records``, which must follow all previously seen records."""
        shard_stats = records.rollup("shard").agg(
            F.count("*"),
            F.max("record_no"),
            F.max(epoch_micros("arrived_at")),
            F.max(F.when(F.col("source") == self.source, F.col("line_id"))),
        )
        for shard, size, max_record, max_arrival, max_line in shard_stats.collect():
            if shard is None:
                self.last_record, self.last_arrival = max_record, max_arrival
                self.last_line = self.last_line if max_line is None else max_line
            else:
                self.shard_sizes[shard] += size

    def records_after(self, lines: DataFrame) -> DataFrame:
        """Build the next topic records from the ``lines`` that have not been published yet."""
        lines = _filter_after_line(lines, self.last_line)
        shard = F.pmod(F.hash("ride"), F.lit(len(self.shard_sizes)))
        sharded = with_slices(lines, ["line_id"]).withColumn("shard", shard)
        numbered = with_running_aggregates(
            sharded, ["shard"], ["line_id"], {"ahead": sum_before(F.lit(1))}
        )
        sent_at = F.greatest(
            F.current_timestamp(), F.timestamp_micros(F.lit(self.last_arrival))
        )
        return numbered.select(
            (F.col("line_id") + self._shift(lines)).alias("record_no"),
            "shard",
            as_wall_clock(sent_at).alias("arrived_at"),
            _payload().alias("payload"),
            (F.get(F.lit(self.shard_sizes), "shard") + F.col("ahead")).alias(
                "shard_offset"
            ),
            F.lit(self.source).alias("source"),
            "line_id",
        )

    def _shift(self, lines: DataFrame) -> int:
        """Return the offset that puts the ids of ``lines`` after the last record number."""
        if self.last_record is None:
            return 0
        min_line_id = lines.agg(F.min("line_id")).first()[0]
        return 0 if min_line_id is None else max(0, self.last_record + 1 - min_line_id)
