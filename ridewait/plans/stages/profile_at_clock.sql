-- The cells of the typical day at the bucket of the newest message.
SELECT zone, ride_count, avg_eta, p90_eta FROM typical_days
WHERE source_table = 'ride_messages' AND time_bucket = (SELECT arg_max(bucket, ts) FROM messages)
