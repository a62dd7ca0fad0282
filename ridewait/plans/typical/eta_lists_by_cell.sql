-- Each cell's distinct remaining waits and how often they occur.
SELECT time_bucket, zone, list(eta::INTEGER ORDER BY eta) AS etas,
       list(riders ORDER BY eta) AS eta_counts, sum(riders)::BIGINT AS ride_count
FROM (
    SELECT time_bucket, zone, eta, count(*) AS riders
    FROM remaining_waits WHERE source_table = 'ride_messages' GROUP BY ALL
)
GROUP BY time_bucket, zone
