"""End-to-end simulation of the pipeline on a historical day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.times import timestamp_ntz_literal
from ridewait.jobs.logs import build_message_log
from ridewait.jobs.profile import ProfileStore
from ridewait.jobs.publish import prepare_message_lines, publish_to_folder
from ridewait.operators.eventlog import prepare_valid_trips
from ridewait.operators.live import profile_at_clock
from ridewait.operators.parsing import with_zone
from ridewait.operators.profile import typical_day
from ridewait.sources.topic import stream_records
from ridewait.streaming.live import LiveZones


def simulate_day(trips: DataFrame, as_of: datetime, output_dir: str) -> DataFrame:
    """Build a message log from trips, publish it up to ``as_of`` and compute the live view.

    Simulates the date of ``as_of``, using all earlier days for the typical-day profile. Each stage
    writes to a subdirectory of ``output_dir``. Returns the live view with each zone's typical mean.
    """
    spark, day = trips.sparkSession, as_of.date()

    history = prepare_valid_trips(trips.where(F.col("pickup_datetime") < str(day)))
    profile_store = ProfileStore(spark, f"{output_dir}/typical_day")
    profile_store.replace(
        typical_day(with_zone(history).withColumnRenamed("pickup_ts", "ts"))
    )

    message_log = build_message_log(trips, day, f"{output_dir}/messages")
    sent_messages = message_log.where(F.col("ts") <= timestamp_ntz_literal(as_of))
    publish_to_folder(prepare_message_lines(sent_messages), f"{output_dir}/topic")

    live_job = LiveZones(spark, f"{output_dir}/live")
    live_job.catch_up(
        stream_records(spark, [f"{output_dir}/topic"]), f"{output_dir}/checkpoint"
    )

    typical_stats = profile_at_clock(
        profile_store.profile(), as_of.hour * 60 + as_of.minute
    )
    baseline = typical_stats.select("zone", F.col("avg_eta").alias("typical_avg_eta"))
    return (
        live_job.result().drop("store_key").join(F.broadcast(baseline), "zone", "left")
    )
