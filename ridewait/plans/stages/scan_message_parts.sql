-- The messages among the staged lines.
SELECT ride_id, ts, longitude, latitude, wait_time, msg_type FROM staged_messages
