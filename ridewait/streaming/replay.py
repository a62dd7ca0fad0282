"""Replay recorded topic data through a streaming job, for backfills and simulations."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.times import timestamp_ntz_literal
from ridewait.primitives.ordered import sample_range_bounds
from ridewait.session import repartition_scan
from ridewait.sources.folders import FileSystem
from ridewait.sources.topic import stream_folder
from ridewait.streaming.base import StreamJob

NUM_REPLAY_BATCHES = 2


def replay(
    job: StreamJob,
    records: DataFrame,
    boundaries: Sequence[datetime] | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay ``records`` through ``job`` in arrival order and return its result.

    Records are delivered to a topic directory one micro-batch at a time. ``boundaries`` are the
    arrival times at which a new batch starts; by default they produce ``NUM_REPLAY_BATCHES``
    batches of similar size. With ``restart``, the job stops after each batch and resumes from its
    checkpoint.
    """
    if boundaries is None:
        (boundaries,) = sample_range_bounds(records, ["arrived_at"], NUM_REPLAY_BATCHES)
    split_conditions = [
        F.col("arrived_at") >= timestamp_ntz_literal(ts) for ts in boundaries
    ]
    return replay_in_batches(job, records, split_conditions, restart)


def replay_in_batches(
    job: StreamJob,
    df: DataFrame,
    split_conditions: Sequence[Column],
    restart: bool = False,
) -> DataFrame:
    """Like :func:`replay` for any rows; each condition is true for rows past one batch boundary."""
    topic = f"{job.folder}/replay/topic"
    checkpoint = f"{job.folder}/replay/checkpoint"
    fs = FileSystem(job.spark, topic)
    fs.make_folder(topic)
    stream = stream_folder(job.spark, topic, df.schema)
    batches = _deliver_batches(df, split_conditions, fs, topic)

    if restart:
        for _ in batches:
            job.catch_up(stream, checkpoint)
    else:
        query = job.start(stream, checkpoint, interval="0 seconds")
        try:
            for _ in batches:
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _deliver_batches(
    df: DataFrame, split_conditions: Sequence[Column], fs: FileSystem, topic: str
) -> Iterator[str]:
    """Stage all batches in one pass, then move them into the topic directory one at a time."""
    batch_idx = sum((condition.cast("int") for condition in split_conditions), F.lit(0))
    stage_dir = f"{topic}-waiting"
    repartition_scan(df).withColumn("part", batch_idx).write.partitionBy(
        "part"
    ).parquet(stage_dir)
    for partition_dir in (f"part={part}" for part in range(len(split_conditions) + 1)):
        if fs.exists(f"{stage_dir}/{partition_dir}"):
            fs.move(f"{stage_dir}/{partition_dir}", f"{topic}/{partition_dir}")
            yield partition_dir
