-- The requests, updates and pickups of the day's rides, numbered in the order of the log.
WITH sent AS (
    SELECT ride_id, request_ts AS ts, longitude, latitude, wait_time, 'REQ' AS msg_type
    FROM day_rides
    UNION ALL
    SELECT ride_id, request_ts + to_seconds(i), longitude, latitude, (wait_time - i)::INTEGER, 'ETA'
    FROM (SELECT *, unnest(range(2, wait_time, 2)) AS i FROM day_rides)
    UNION ALL
    SELECT ride_id, pickup_ts, longitude, latitude, wait_time, 'PKP' FROM day_rides
)
SELECT row_number() OVER (ORDER BY ts, list_position(['REQ', 'ETA', 'PKP'], msg_type), ride_id) - 1
           AS seq, *
FROM sent
