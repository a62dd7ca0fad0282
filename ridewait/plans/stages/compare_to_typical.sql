-- The rides that the stored log leaves open, beside its typical day at the newest message.
WITH live AS (
    SELECT zone, (SELECT arg_max(bucket, ts) FROM messages) AS time_bucket, count(*) AS live_count,
           avg(eta) AS live_avg_eta, quantile_cont(eta, 0.9) AS live_p90_eta
    FROM logged_open_rides WHERE zone IS NOT NULL GROUP BY zone
)
SELECT live.*, ride_count AS typical_count, avg_eta AS typical_avg_eta, p90_eta AS typical_p90_eta,
       live_avg_eta - avg_eta AS avg_delta,
       CASE WHEN avg_delta IS NULL THEN 'no_baseline' WHEN avg_delta > 1e-6 THEN 'worse'
            WHEN avg_delta < -1e-6 THEN 'better' ELSE 'same' END AS verdict
FROM live
LEFT JOIN (FROM typical_days WHERE source_table = 'ride_messages') USING (zone, time_bucket)
