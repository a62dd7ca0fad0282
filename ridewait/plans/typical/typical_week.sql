-- A typical day for each weekday; a wait across midnight reaches the weekday before.
WITH cells AS (
    SELECT isodow(ts - to_seconds(eta))::INTEGER AS day_of_week, time_bucket, zone,
           count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
    FROM remaining_waits WHERE source_table = 'ride_messages' GROUP BY ALL
), weekdays AS (
    SELECT isodow(ts) AS day_of_week, count(DISTINCT ts::DATE) AS dates FROM messages GROUP BY ALL
)
SELECT cells.*, ride_count / dates AS rides_per_day
FROM cells LEFT JOIN weekdays ON cells.day_of_week = weekdays.day_of_week
