-- The pickups in a zone that waited a minute or more.
SELECT seq, ride_id, bucket AS time_bucket, zone, floor(wait_time / 60)::INTEGER AS waited_minutes
FROM messages WHERE msg_type = 'PKP' AND zone IS NOT NULL AND wait_time >= 60
