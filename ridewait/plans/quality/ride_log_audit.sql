-- Each ride's messages against the protocol.
WITH counts AS (
    SELECT ride_id, count(*) FILTER (msg_type = 'REQ') AS request_count,
           count(*) FILTER (msg_type = 'ETA') AS update_count,
           count(*) FILTER (msg_type = 'PKP') AS pickup_count,
           count(*) FILTER (msg_type <> 'PKP' AND seq > pickup_seq) AS after_pickup_count,
           count(DISTINCT zone)::INTEGER AS zone_count
    FROM (
        SELECT DISTINCT *,
               min(seq) FILTER (msg_type = 'PKP') OVER (PARTITION BY ride_id) AS pickup_seq
        FROM messages
    )
    GROUP BY ride_id
)
SELECT counts.*, date_diff('second', r.ts, p.ts) - p.wait_time AS wait_gap,
       request_count = 1 AND pickup_count = 1 AND after_pickup_count = 0 AND wait_gap = 0 AS sound
FROM counts LEFT JOIN requests r USING (ride_id) LEFT JOIN served_rides p USING (ride_id)
