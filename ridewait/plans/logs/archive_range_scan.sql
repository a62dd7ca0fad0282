-- The messages of one night.
SELECT seq, ride_id, ts, zone, wait_time, msg_type
FROM messages WHERE ts >= TIMESTAMP '2013-01-07 22:30:00' AND ts < TIMESTAMP '2013-01-08 09:15:00'
