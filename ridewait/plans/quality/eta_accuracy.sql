-- The errors of the served rides' estimates.
WITH estimates AS (
    SELECT DISTINCT m.*, date_diff('second', m.ts, p.ts) - m.wait_time AS miss
    FROM messages m JOIN served_rides p USING (ride_id)
    WHERE m.msg_type <> 'PKP' AND m.ts <= p.ts
)
SELECT hour(ts)::INTEGER AS hour_of_day, least(floor(wait_time / 60), 15)::INTEGER AS eta_minutes,
       count(*) AS estimate_count, avg(miss) AS avg_error, avg(abs(miss)) AS avg_abs_error,
       quantile_cont(abs(miss), 0.9) AS p90_abs_error, count(*) FILTER (miss > 60) AS late_count
FROM estimates GROUP BY ALL
