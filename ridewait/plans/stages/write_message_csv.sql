-- Writing them as CSV and reading them back leaves the stored messages as they are.
SELECT seq, ride_id, ts, longitude, latitude, wait_time, msg_type FROM messages
