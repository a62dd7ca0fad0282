-- The rides open at 23:55, worked out from the trips without any log or stream.
WITH pickups AS (
    SELECT *, wait_time - date_diff('second', TIMESTAMP '2013-01-07 23:55:00', ts) AS waited
    FROM events_on_map WHERE source_table = 'trip_pickups' AND zone IS NOT NULL
), live AS (
    SELECT zone, count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
    FROM (SELECT *, wait_time - 2 * floor(waited / 2) AS eta FROM pickups)
    WHERE waited >= 0 AND waited < wait_time AND ts < TIMESTAMP '2013-01-08'
    GROUP BY zone
), typical AS (
    SELECT zone, avg(eta) AS typical_avg_eta
    FROM remaining_waits
    WHERE source_table = 'trip_pickups' AND ts < TIMESTAMP '2013-01-07' AND time_bucket = 1435
    GROUP BY zone
)
FROM live LEFT JOIN typical USING (zone)
