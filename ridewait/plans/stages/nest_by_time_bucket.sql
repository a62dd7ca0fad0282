-- The cells of the typical day, gathered by time bucket.
SELECT time_bucket, '60b-' || time_bucket AS store_key,
       list(struct_pack(zone, ride_count, avg_eta, p90_eta) ORDER BY zone) AS zones
FROM typical_days WHERE source_table = 'ride_messages' GROUP BY time_bucket
