-- The live view of the rides with a recent estimate and no recent pickup.
WITH waiting AS (
    SELECT last(zone ORDER BY ts, record_no) FILTER (zone IS NOT NULL) AS zone,
           last(wait_time ORDER BY ts, record_no) AS eta
    FROM topic_messages
    WHERE ts + INTERVAL 300 SECOND
        > (SELECT date_trunc('second', max(arrived_at)) FROM topic_records)
    GROUP BY ride_id HAVING bool_and(msg_type <> 'PKP')
)
SELECT zone, count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
FROM waiting WHERE zone IS NOT NULL GROUP BY zone
