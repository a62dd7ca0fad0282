-- Requests and pickups that came in time, in each of the three windows that hold them.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, zone,
       count(*) FILTER (msg_type = 'REQ') AS request_count,
       count(*) FILTER (msg_type = 'PKP') AS pickup_count,
       avg(wait_time) FILTER (msg_type = 'PKP') AS avg_wait
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM topic_messages)
WHERE msg_type <> 'ETA' AND zone IS NOT NULL AND arrived_at <= ts + INTERVAL 600 SECOND
GROUP BY window_start, zone
