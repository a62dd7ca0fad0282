"""Log line topics, backed by Kafka or by a directory of Parquet files.

Both produce records with ``record_no``, ``shard``, ``arrived_at`` and ``payload`` columns.
*Arrival order* means ordering by ``arrived_at``, then ``record_no``.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewait.functions.times import as_wall_clock
from ridewait.schemas import TOPIC_RECORDS_SCHEMA

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 2**16


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL: ``kafka://host:port,host:port/topic,topic``."""
    return location.startswith(_KAFKA_SCHEME)


def kafka_options(url: str, topic_option: str) -> dict[str, str]:
    """Parse a Kafka URL, including any ``?name=value`` parameters, into Spark connector options."""
    parts = urlsplit(url)
    brokers = parts.netloc
    topics = parts.path.removeprefix("/")
    if not (brokers and topics):
        raise ValueError(f"expected {_KAFKA_SCHEME}<brokers>/<topics>, not {url}")
    return {"kafka.bootstrap.servers": brokers, topic_option: topics} | dict(
        parse_qsl(parts.query)
    )


def from_kafka(kafka_df: DataFrame, topics: Sequence[str], time_zone: str) -> DataFrame:
    """Convert Kafka connector rows to topic records, with ``arrived_at`` local to ``time_zone``.

    ``record_no`` interleaves the offsets of all partitions of ``topics``, so it is unique.
    """
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic"))
    offset = F.col("offset") * len(topics) + topic_index
    return kafka_df.select(
        (offset * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("record_no"),
        F.col("partition").alias("shard"),
        as_wall_clock(F.from_utc_timestamp("timestamp", time_zone)).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def stream_records(
    spark: SparkSession, sources: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Union all ``sources``, each a topic directory or a Kafka URL, into one record stream."""

    def read_source(source: str) -> DataFrame:
        if is_kafka(source):
            options = {"startingOffsets": "earliest"} | kafka_options(
                source, "subscribe"
            )
            kafka_df = spark.readStream.load(format="kafka", **options)
            return from_kafka(kafka_df, options["subscribe"].split(","), time_zone)
        return stream_folder(spark, source, TOPIC_RECORDS_SCHEMA)

    if not sources:
        raise ValueError("a stream needs at least one source")
    return reduce(DataFrame.unionByName, map(read_source, sources))


def write_to_kafka(df: DataFrame, key: Column, payload: Column, url: str) -> None:
    """Write rows to a Kafka topic, preserving per-key order within each Spark partition."""
    records = df.select(key.alias("key"), payload.alias("value"))
    records.write.save(format="kafka", **kafka_options(url, "topic"))
