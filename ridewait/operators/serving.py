"""Serving records for the front end: one per key, mapping each zone to its statistics.

Each record stores the statistics in two forms: ``fields`` holds the encoded strings for the front
end, and ``zones`` holds the unrounded values for downstream jobs. Both are bounded by the grid size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.text import encode_stats, serving_key
from ridewait.functions.times import MINUTE
from ridewait.schemas import CELL_KEYS, STAT_COLUMNS, ZONE_STATS_SCHEMA

CURRENT_KEY = "current"
RECORD_SCHEMA = f"store_key string, fields map<string,string>, zones array<struct<{ZONE_STATS_SCHEMA}>>"
PROFILE_RECORD_SCHEMA = f"time_bucket int, {RECORD_SCHEMA}"


def nest_by_time_bucket(profile: DataFrame, period: int = MINUTE) -> DataFrame:
    """Build one serving record per time bucket of a typical-day profile."""
    store_key = serving_key(F.col("time_bucket"), period)
    return _nest_zone_stats(profile, store_key, "time_bucket")


def build_current_record(live_view: DataFrame) -> DataFrame:
    """Build the single serving record for a live view, even if no riders are waiting."""
    return _nest_zone_stats(live_view, F.lit(CURRENT_KEY))


def _nest_zone_stats(
    stats: DataFrame, store_key: Column, *group_keys: str
) -> DataFrame:
    map_entry = F.struct(
        F.col("zone").cast("string"), encode_stats(*map(F.col, STAT_COLUMNS))
    )
    return stats.groupBy(*group_keys).agg(
        store_key.alias("store_key"),
        F.map_from_entries(F.sort_array(F.collect_list(map_entry))).alias("fields"),
        F.sort_array(F.collect_list(F.struct("zone", *STAT_COLUMNS))).alias("zones"),
    )


def explode_record_stats(records: DataFrame) -> DataFrame:
    """Explode ``zones`` into one row of numeric statistics per record and zone."""
    return records.select("*", F.inline("zones")).drop("fields", "zones")


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row of key, field and value strings per record and zone."""
    return records.select(
        "store_key", F.explode("fields").alias("zone_field", "stats_text")
    )


def decode_record_fields(records: DataFrame) -> DataFrame:
    """Parse the strings from :func:`explode_record_fields` into numbers, as a front end would."""
    encoded_fields = explode_record_fields(records)
    parsed_stats = F.from_csv(
        "stats_text", "ride_count bigint, avg_eta double, p90_eta double"
    )
    return encoded_fields.withColumn("stats", parsed_stats).select(
        "store_key", "zone_field", "stats.*"
    )


def upsert_cells(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cells into a typical-day profile; ``outcome`` is ``added``, ``updated`` or ``kept``."""
    old_cells = existing.select(*CELL_KEYS, F.struct(*STAT_COLUMNS).alias("old"))
    new_cells = updates.select(*CELL_KEYS, F.struct(*STAT_COLUMNS).alias("new"))
    outcome = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "kept")
        .otherwise("updated")
    )
    return (
        old_cells.join(new_cells, list(CELL_KEYS), "full")
        .withColumn("stats", F.coalesce("new", "old"))
        .select(*CELL_KEYS, "stats.*", outcome.alias("outcome"))
    )
