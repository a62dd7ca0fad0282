-- Each ride's first update, between its first request and first pickup, that slips over a minute.
WITH firsts AS (
    FROM topic_messages QUALIFY arrival = min(arrival) OVER (PARTITION BY ride_id, msg_type)
)
SELECT u.ride_id, u.record_no, u.ts, u.zone,
       date_diff('second', r.ts, u.ts) + u.wait_time - r.wait_time AS slip_seconds
FROM topic_messages u
JOIN firsts r ON r.ride_id = u.ride_id AND r.msg_type = 'REQ'
LEFT JOIN firsts p ON p.ride_id = u.ride_id AND p.msg_type = 'PKP'
WHERE u.msg_type = 'ETA' AND u.arrival > r.arrival AND (p.arrival IS NULL OR u.arrival < p.arrival)
  AND slip_seconds > 60
QUALIFY u.arrival = min(u.arrival) OVER (PARTITION BY u.ride_id)
