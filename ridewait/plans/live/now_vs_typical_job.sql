-- The final live view beside the raw logs' typical day at the minute of the newest message.
WITH live AS (SELECT *, (SELECT arg_max(bucket, ts) FROM topic_messages) AS clock FROM live_view)
SELECT live.zone, clock AS time_bucket,
       live.ride_count AS live_count, live.avg_eta AS live_avg_eta, live.p90_eta AS live_p90_eta,
       t.ride_count AS typical_count, t.avg_eta AS typical_avg_eta, t.p90_eta AS typical_p90_eta,
       live.avg_eta - t.avg_eta AS avg_delta,
       CASE WHEN avg_delta IS NULL THEN 'no_baseline' WHEN avg_delta > 1e-6 THEN 'worse'
            WHEN avg_delta < -1e-6 THEN 'better' ELSE 'same' END AS verdict
FROM live LEFT JOIN (FROM typical_days WHERE source_table = 'log_lines') t
  ON t.zone = live.zone AND t.time_bucket = clock
