-- Each ride's request, pickup and latest sign of life.
WITH latest AS (
    SELECT ride_id, max(ts) AS last_ts,
           last(zone ORDER BY ts, seq) FILTER (zone IS NOT NULL) AS last_zone
    FROM messages GROUP BY ride_id
)
SELECT ride_id, r.ts AS request_ts, r.wait_time AS first_eta, p.ts AS pickup_ts, p.wait_time,
       last_ts, last_zone, CASE WHEN p.ts IS NULL THEN 'waiting' ELSE 'picked_up' END AS status
FROM latest LEFT JOIN requests r USING (ride_id) LEFT JOIN served_rides p USING (ride_id)
