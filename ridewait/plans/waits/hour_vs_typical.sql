-- Each zone's hours against its rides at the same hour on other dates.
WITH hours AS (
    SELECT zone, date_trunc('hour', ts) AS hour_start, count(*) AS ride_count,
           avg(wait_time) AS avg_wait
    FROM zoned_rides GROUP BY ALL
), compared AS (
    SELECT hours.*, count(ride_id) AS typical_count, avg(wait_time) AS typical_wait
    FROM hours LEFT JOIN zoned_rides other
      ON other.zone = hours.zone AND hour(ts) = hour(hour_start) AND ts::DATE <> hour_start::DATE
    GROUP BY ALL
)
SELECT *, CASE WHEN typical_wait IS NULL THEN 'no_baseline'
               WHEN avg_wait - typical_wait > 1e-6 THEN 'worse'
               WHEN avg_wait - typical_wait < -1e-6 THEN 'better' ELSE 'same' END AS verdict
FROM compared
