-- Messages over 120 seconds older than the newest one stored before them.
SELECT *, date_diff('second', ts, clock_ts) AS behind_seconds,
       date_trunc('hour', ts) <> date_trunc('hour', clock_ts) AS missed_hour
FROM (
    SELECT *,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts
    FROM (SELECT DISTINCT seq, ride_id, ts FROM messages)
)
WHERE behind_seconds > 120
