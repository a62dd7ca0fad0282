-- Each zone's mean wait against the mean of its rides' city-wide hourly norms.
SELECT zone, count(*) AS ride_count, avg(wait_time) AS avg_wait,
       quantile_cont(wait_time, 0.9) AS p90_wait, avg(norm) AS expected_wait,
       avg_wait / nullif(expected_wait, 0) AS wait_ratio,
       coalesce(ride_count >= 5 AND wait_ratio > 1.25, false) AS underserved
FROM (SELECT *, avg(wait_time) OVER (PARTITION BY hour(ts)) AS norm FROM zoned_rides)
GROUP BY zone
