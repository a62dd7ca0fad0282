-- The messages up to the moment that follow their ride's last pickup, by ride.
WITH since_pickup AS (
    FROM messages WHERE ts <= TIMESTAMP '2013-01-22 00:05:00'
    QUALIFY coalesce(seq > max(seq) FILTER (msg_type = 'PKP') OVER (PARTITION BY ride_id), true)
)
SELECT ride_id, arg_max(zone, seq) FILTER (zone IS NOT NULL) AS zone,
       arg_max(wait_time, seq) AS eta, arg_max(ts, seq) AS last_ts,
       date_diff('second', last_ts, TIMESTAMP '2013-01-22 00:05:00') AS silent_seconds
FROM since_pickup GROUP BY ride_id
