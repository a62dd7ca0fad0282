-- The first to arrive of each set of equal messages.
SELECT arg_min(record_no, arrival) AS record_no,
       seq, ride_id, ts, longitude, latitude, wait_time, msg_type
FROM topic_messages GROUP BY ALL
