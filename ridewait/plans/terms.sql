-- The notions that the queries' definitions share.
WITH
-- The raw text of all tables side by side, each line as the seven fields of a log.
split_lines AS NOT MATERIALIZED (
    SELECT 'log_lines' AS source_table, line_id AS row_id, line AS raw_line,
           string_split(rtrim(line, chr(13) || chr(10)), ',') AS f
    FROM log_lines
    UNION ALL
    SELECT 'topic_records', record_no, payload,
           string_split(rtrim(payload, chr(13) || chr(10)), ',')
    FROM topic_records
    UNION ALL
    SELECT 'staged_lines', line_id, line,
           string_split('0,' || rtrim(line, chr(13) || chr(10)) || ',' || CASE kind
               WHEN 'request' THEN 'REQ' WHEN 'eta' THEN 'ETA' WHEN 'pickup' THEN 'PKP' ELSE ''
           END, ',')
    FROM staged_lines
    UNION ALL
    SELECT 'archive_lines', line_id, line,
           ['0', '0', CASE WHEN v[1][11] = ':' THEN v[1][:10] || ' ' || v[1][12:] END,
            v[2], v[3], v[4], 'PKP']
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN json_extract_string(
            line, ['$.timestamp', '$.longitude', '$.latitude', '$.wait_time']
        ) END AS v
        FROM archive_lines
    )
),
typed_lines AS NOT MATERIALIZED (
    SELECT source_table, row_id, raw_line, f, ids[1] AS seq, ids[2] AS ride_id,
           CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(f[3] AS TIMESTAMP) END AS ts,
           numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS wait_time,
           f[7] AS msg_type
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN try_cast(t AS BIGINT) END
                FOR t IN f[1:2]] AS ids,
               [CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                     THEN try_cast(t AS DOUBLE) END
                FOR t IN f[4:6]] AS numbers
        FROM split_lines
    )
),
judged_lines AS NOT MATERIALIZED (
    SELECT *, CASE
        WHEN f[2] = 'ride_id' THEN 'header'
        WHEN len(f) IS DISTINCT FROM 7 THEN 'fields'
        WHEN seq IS NULL OR ride_id IS NULL THEN 'id'
        WHEN ts IS NULL THEN 'time'
        WHEN longitude IS NULL OR latitude IS NULL THEN 'point'
        WHEN wait_time IS NULL OR wait_time NOT BETWEEN 0 AND 86400 THEN 'wait'
        WHEN msg_type NOT IN ('REQ', 'ETA', 'PKP') THEN 'type'
    END AS reason
    FROM typed_lines
),
trips AS NOT MATERIALIZED (
    SELECT * EXCLUDE (wait_time), times[1] AS pickup_ts, times[2] AS dropoff_ts,
           NOT coalesce(wait_time BETWEEN 0 AND 86400, false) AS imputed,
           CASE WHEN wait_time BETWEEN 0 AND 86400 THEN wait_time ELSE floor(
               -300 * ln((('0x' || md5('42:' || trip_id)[:8])::BIGINT + 0.5e0) / 4294967296)
           )::INTEGER END AS trip_wait
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     THEN try_cast(t AS TIMESTAMP) END
                FOR t IN [pickup_datetime, dropoff_datetime]] AS times
        FROM taxi_trips
    )
    WHERE times[1] IS NOT NULL
),
-- Everything that has a point, with its zone and time bucket. A trip appears with both its ends.
events_on_map AS NOT MATERIALIZED (
    SELECT *,
           (longitude + 74.05e0) / (-73.87e0 + 74.05e0) AS x,
           (40.89e0 - latitude) / (40.89e0 - 40.68e0) AS y,
           CASE WHEN x >= 0 AND x < 1 AND y >= 0 AND y < 1
                THEN try_cast(20 * floor(y * 20) + floor(x * 20) AS INTEGER) END AS zone,
           (60 * hour(ts) + minute(ts))::INTEGER AS bucket
    FROM (
        SELECT source_table, row_id, seq, ride_id, ts, longitude, latitude, wait_time, msg_type
        FROM judged_lines WHERE reason IS NULL
        UNION ALL
        SELECT 'ride_messages', seq, seq, ride_id, date_trunc('second', ts), longitude, latitude,
               wait_time, msg_type
        FROM ride_messages
        WHERE ride_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(wait_time)
          AND wait_time BETWEEN 0 AND 86400 AND msg_type IN ('REQ', 'ETA', 'PKP')
        UNION ALL
        SELECT 'trip_pickups', trip_id, NULL, NULL, pickup_ts, pickup_longitude, pickup_latitude,
               trip_wait, 'PKP'
        FROM trips
        UNION ALL
        SELECT 'trip_dropoffs', trip_id, NULL, NULL,
               CASE WHEN dropoff_ts >= pickup_ts THEN dropoff_ts END,
               dropoff_longitude, dropoff_latitude, NULL, NULL
        FROM trips
    )
),
messages AS (FROM events_on_map WHERE source_table = 'ride_messages'),
staged_messages AS (FROM events_on_map WHERE source_table = 'staged_lines'),
topic_messages AS (
    SELECT e.*, record_no, arrived_at, row_number() OVER (ORDER BY arrived_at, record_no) AS arrival
    FROM events_on_map e JOIN topic_records ON record_no = row_id
    WHERE source_table = 'topic_records'
),
requests AS (
    FROM messages WHERE msg_type = 'REQ'
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ts, seq) = 1
),
served_rides AS (
    SELECT *, ts - to_seconds(floor(wait_time)) AS start_ts
    FROM messages WHERE msg_type = 'PKP'
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ts, seq) = 1
),
zoned_rides AS (FROM served_rides WHERE zone IS NOT NULL),
logged_open_rides AS (
    SELECT ride_id, arg_max(zone, seq) FILTER (zone IS NOT NULL) AS zone,
           arg_max(wait_time, seq) AS eta
    FROM (
        FROM messages
        QUALIFY coalesce(seq > max(seq) FILTER (msg_type = 'PKP') OVER (PARTITION BY ride_id), true)
    )
    GROUP BY ride_id
),
-- One row for each pickup in a zone and each whole minute that it waited.
remaining_waits AS NOT MATERIALIZED (
    SELECT source_table, ts, zone, ((bucket - d + 1440) % 1440)::INTEGER AS time_bucket,
           60e0 * d AS eta
    FROM (
        SELECT *, unnest(generate_series(1, floor(wait_time / 60)::BIGINT)) AS d
        FROM events_on_map WHERE msg_type = 'PKP' AND zone IS NOT NULL
    )
),
typical_days AS NOT MATERIALIZED (
    SELECT source_table, time_bucket, zone,
           count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
    FROM remaining_waits GROUP BY source_table, time_bucket, zone
),
-- The trips of the day that is turned into a log, numbered as rides.
day_rides AS (
    SELECT row_number() OVER (ORDER BY pickup_ts - to_seconds(trip_wait), trip_id) - 1 AS ride_id,
           pickup_ts - to_seconds(trip_wait) AS request_ts, pickup_ts,
           pickup_longitude AS longitude, pickup_latitude AS latitude, trip_wait AS wait_time,
           trip_id, imputed
    FROM trips
    WHERE pickup_ts > TIMESTAMP '2013-01-07' AND pickup_ts < TIMESTAMP '2013-01-08'
),
-- A ride's state after each of its messages on the topic, and when the next one arrived.
ride_states AS (
    SELECT *, msg_type <> 'PKP' AS is_open,
           CASE WHEN msg_type <> 'PKP' THEN last_value(zone IGNORE NULLS)
               OVER (PARTITION BY ride_id, pickups_before ORDER BY arrival) END AS ride_zone,
           lead(arrived_at) OVER (PARTITION BY ride_id ORDER BY arrival) AS replaced_at
    FROM (
        SELECT *, count(*) FILTER (msg_type = 'PKP') OVER (
            PARTITION BY ride_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS pickups_before
        FROM topic_messages
    )
),
open_rides AS (
    SELECT ride_id, ride_zone AS zone, wait_time AS eta, record_no AS last_record_no
    FROM ride_states WHERE is_open AND replaced_at IS NULL
),
live_view AS (
    SELECT zone, count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
    FROM open_rides WHERE zone IS NOT NULL GROUP BY zone
),
minute_views AS (
    SELECT minute_start, ride_zone AS zone, count(*) AS ride_count, avg(wait_time) AS avg_eta,
           quantile_cont(wait_time, 0.9) AS p90_eta
    FROM (SELECT DISTINCT date_trunc('minute', arrived_at) AS minute_start FROM topic_messages)
    JOIN ride_states
      ON minute_start >= date_trunc('minute', arrived_at)
     AND minute_start < coalesce(date_trunc('minute', replaced_at), TIMESTAMP 'infinity')
    WHERE ride_zone IS NOT NULL
    GROUP BY minute_start, ride_zone
),
-- Each zone's live statistics at the last tick after which it held an open ride.
last_known_view AS (
    WITH ticks AS (SELECT DISTINCT date_trunc('second', arrived_at) AS tick FROM topic_messages),
    states AS (
        SELECT ride_zone AS zone, wait_time AS eta, date_trunc('second', arrived_at) AS since,
               coalesce(date_trunc('second', replaced_at), TIMESTAMP '9999-12-31') AS replaced
        FROM ride_states WHERE ride_zone IS NOT NULL
    ), last_written AS (
        SELECT zone, eta, tick FROM states ASOF JOIN ticks ON replaced > tick
        WHERE since < replaced
        QUALIFY tick = max(tick) OVER (PARTITION BY zone)
    )
    SELECT zone, count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta,
           tick AS written_at, tick < (SELECT max(tick) FROM ticks) AS stale
    FROM last_written GROUP BY zone, tick
)
