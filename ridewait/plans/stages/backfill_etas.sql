-- The riders with each remaining wait in each cell.
SELECT time_bucket, zone, eta::INTEGER AS eta, count(*) AS riders
FROM remaining_waits WHERE source_table = 'ride_messages' GROUP BY ALL
