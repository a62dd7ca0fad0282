-- The ten earliest messages.
SELECT (row_number() OVER (ORDER BY ts, seq))::INTEGER AS place,
       seq, ride_id, ts, longitude, latitude, wait_time, msg_type
FROM messages QUALIFY place <= 10
