"""Schemas of the tables that several jobs share. Nothing in the package infers a schema."""

MESSAGE_PART_SCHEMA = "ride_id bigint, ts timestamp_ntz, longitude double, latitude double, wait_time double"
MESSAGES_SCHEMA = f"seq bigint, {MESSAGE_PART_SCHEMA}, msg_type string"
JSON_LINE_SCHEMA = (
    "timestamp string, longitude string, latitude string, wait_time string"
)
TOPIC_RECORDS_SCHEMA = (
    "record_no bigint, shard int, arrived_at timestamp_ntz, payload string"
)
ZONE_STATS_SCHEMA = "zone int, ride_count bigint, avg_eta double, p90_eta double"
PROFILE_SCHEMA = f"time_bucket int, {ZONE_STATS_SCHEMA}"

# Field order of a five-field message file and of a seven-field log.
NUMBER_FIELDS = ("longitude", "latitude", "wait_time")
PART_FIELDS = ("ride_id", "ts", *NUMBER_FIELDS)
LOG_FIELDS = ("seq", *PART_FIELDS, "msg_type")

CELL_KEYS = ("time_bucket", "zone")
STAT_COLUMNS = ("ride_count", "avg_eta", "p90_eta")
