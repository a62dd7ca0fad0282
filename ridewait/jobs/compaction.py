"""Remove duplicates caused by retries and replays from the hourly archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.times import HOUR, floor_time
from ridewait.schemas import LOG_FIELDS
from ridewait.session import materialize
from ridewait.sources.archive import scan_archive, write_archive
from ridewait.sources.folders import atomic_output


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on all log fields but ``seq``; keep the lowest ``seq`` and count ``copies``."""
    key_cols = (name for name in LOG_FIELDS if name != "seq")
    return messages.groupBy(*key_cols).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )


def compact_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Rewrite an archive without duplicates and return per-hour statistics.

    The new archive is written atomically to ``output`` and the source is left unchanged, so an
    interrupted run loses no data. Switch readers to the new archive before deleting the old one.
    """
    deduplicated = materialize(deduplicate_messages(scan_archive(spark, archive)))
    with atomic_output(spark, output) as folder:
        write_archive(deduplicated.select(*LOG_FIELDS), folder)

    hour_start = floor_time("ts", HOUR).alias("hour_start")
    stats_before = deduplicated.groupBy(hour_start).agg(
        F.sum("copies").alias("rows_before")
    )
    stats_after = (
        scan_archive(spark, output)
        .groupBy(hour_start)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("ride_id").alias("ride_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return stats_before.join(stats_after, "hour_start")
