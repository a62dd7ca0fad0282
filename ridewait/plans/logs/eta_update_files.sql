-- An update for every two seconds of each staged request's wait.
SELECT ride_id, ts + to_seconds(i) AS ts, longitude, latitude,
       (floor(wait_time) - i)::INTEGER AS wait_time
FROM (
    SELECT *, unnest(range(2, floor(wait_time)::BIGINT, 2)) AS i
    FROM staged_messages WHERE msg_type = 'REQ'
)
