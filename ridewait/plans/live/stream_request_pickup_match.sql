-- Each request with the earliest pickup of its ride within the following hour.
SELECT r.record_no AS request_record_no, r.ride_id, r.ts AS request_ts, r.zone,
       r.wait_time AS promised_wait, min(p.ts) AS pickup_ts,
       min(date_diff('second', r.ts, p.ts))::INTEGER AS actual_wait
FROM topic_messages r LEFT JOIN topic_messages p
  ON p.ride_id = r.ride_id AND p.msg_type = 'PKP' AND p.ts BETWEEN r.ts AND r.ts + INTERVAL 1 HOUR
WHERE r.msg_type = 'REQ'
GROUP BY ALL
