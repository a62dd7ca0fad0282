-- Runs of consecutive hours with a mean wait above 450 seconds.
WITH slow_rides AS (
    SELECT zone, date_trunc('hour', ts) AS hour_start, wait_time
    FROM zoned_rides QUALIFY avg(wait_time) OVER (PARTITION BY zone, hour_start) > 450
), runs AS (
    SELECT *,
           hour_start - to_hours(dense_rank() OVER (PARTITION BY zone ORDER BY hour_start)) AS run
    FROM slow_rides
)
SELECT zone, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start)::INTEGER AS hour_count, count(*) AS ride_count,
       avg(wait_time) AS avg_wait, max(wait_time) AS max_wait
FROM runs GROUP BY zone, run
