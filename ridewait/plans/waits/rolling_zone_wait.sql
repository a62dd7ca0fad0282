-- Each zone and date with its rides of the last fourteen dates, by their age in days.
WITH aged AS (
    SELECT zone, pickup_date, pickup_date - ts::DATE AS age, wait_time
    FROM (SELECT DISTINCT zone, ts::DATE AS pickup_date FROM zoned_rides)
    JOIN zoned_rides USING (zone)
    WHERE age BETWEEN 0 AND 13
)
SELECT zone, pickup_date, count(*) FILTER (age = 0) AS day_count,
       count(*) FILTER (age < 7) AS week_count, avg(wait_time) FILTER (age < 7) AS week_avg_wait,
       quantile_cont(wait_time, 0.9) FILTER (age < 7) AS week_p90_wait,
       avg(wait_time) FILTER (age >= 7) AS previous_avg_wait
FROM aged GROUP BY zone, pickup_date
