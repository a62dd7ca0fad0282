-- Each hour before and after its copies are dropped.
SELECT date_trunc('hour', ts) AS hour_start, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, count(DISTINCT ride_id) AS ride_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT ride_id, ts, min(seq) AS seq, count(*) AS copies
    FROM messages GROUP BY ride_id, ts, msg_type, wait_time, longitude, latitude
)
GROUP BY hour_start
