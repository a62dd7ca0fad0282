-- The messages among the raw log lines.
SELECT row_id AS line_id, seq, ride_id, ts, longitude, latitude, wait_time,
       CASE msg_type WHEN 'REQ' THEN 'REQUEST' WHEN 'ETA' THEN 'ETA_UPDATE' ELSE 'PICKUP' END
           AS message_type,
       zone, bucket AS time_bucket
FROM events_on_map WHERE source_table = 'log_lines'
