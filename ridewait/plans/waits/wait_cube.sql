-- Waits for every subset of zone, weekday and hour.
SELECT coalesce(z, -1) AS zone, coalesce(d, -1)::INTEGER AS day_of_week,
       coalesce(h, -1)::INTEGER AS hour_of_day, count(*) AS ride_count, avg(wait_time) AS avg_wait,
       quantile_cont(wait_time, 0.5) AS p50_wait, quantile_cont(wait_time, 0.9) AS p90_wait,
       max(wait_time) AS max_wait, count(*) FILTER (wait_time > 600) AS long_count
FROM (SELECT zone AS z, isodow(ts) AS d, hour(ts) AS h, wait_time FROM zoned_rides)
GROUP BY CUBE (z, d, h) HAVING count(*) > 0
