-- Each zone's requests, split wherever more than 120 seconds pass without one.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY zone ORDER BY ts) > INTERVAL 120 SECOND AS opens
    FROM topic_messages WHERE msg_type = 'REQ' AND zone IS NOT NULL
)
SELECT zone, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS request_count,
       avg(wait_time) AS avg_promised_wait
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone ORDER BY ts) AS burst FROM gaps)
GROUP BY zone, burst
