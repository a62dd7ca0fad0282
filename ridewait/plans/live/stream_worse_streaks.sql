-- Runs of three or more consecutive minutes with a live mean above the typical one.
WITH worse AS (
    SELECT v.zone, minute_start, v.avg_eta / t.avg_eta AS ratio,
           minute_start - to_minutes(row_number() OVER (PARTITION BY v.zone ORDER BY minute_start))
               AS run
    FROM minute_views v JOIN typical_days t
      ON t.zone = v.zone AND t.time_bucket = 60 * hour(minute_start) + minute(minute_start)
    WHERE t.source_table = 'ride_messages' AND v.avg_eta - t.avg_eta > 1e-6
)
SELECT zone, min(minute_start) AS first_minute, max(minute_start) AS last_minute,
       count(*)::INTEGER AS minute_count, max(ratio) AS worst_ratio
FROM worse GROUP BY zone, run HAVING count(*) >= 3
