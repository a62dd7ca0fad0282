-- The rides open after the messages before the cut, and after all of them.
WITH marked AS (
    SELECT *, coalesce(seq < (
        SELECT min(seq) FROM messages WHERE ts > TIMESTAMP '2013-01-22 00:05:00'
    ), true) AS is_logged
    FROM messages
), at_start AS (
    SELECT ride_id, arg_max(zone, seq) FILTER (zone IS NOT NULL) AS zone,
           arg_max(wait_time, seq) AS eta
    FROM (
        FROM marked WHERE is_logged
        QUALIFY coalesce(seq > max(seq) FILTER (msg_type = 'PKP') OVER (PARTITION BY ride_id), true)
    )
    GROUP BY ride_id
), carried AS (
    SELECT ride_id FROM at_start
    EXCEPT
    SELECT ride_id FROM marked WHERE msg_type = 'PKP' AND NOT is_logged
)
SELECT stage, zone, count(*) AS ride_count, avg(eta) AS avg_eta,
       quantile_cont(eta, 0.9) AS p90_eta, count(*) FILTER (is_carried) AS carried_count
FROM (
    SELECT 'start' AS stage, zone, eta, true AS is_carried FROM at_start
    UNION ALL
    SELECT 'end', zone, eta, ride_id IN (FROM carried) FROM logged_open_rides
)
WHERE zone IS NOT NULL
GROUP BY stage, zone
