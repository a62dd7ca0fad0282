-- The archive's typical day under each usable grid setting.
WITH placed AS (
    SELECT grid_id, num_cols, num_rows, period_seconds AS p, ts, wait_time,
           (longitude - min_lng) / (max_lng - min_lng) AS east,
           (max_lat - latitude) / (max_lat - min_lat) AS south
    FROM events_on_map, grid_settings
    WHERE source_table = 'archive_lines' AND max_lng > min_lng AND max_lat > min_lat
      AND num_cols > 0 AND num_rows > 0 AND period_seconds > 0
      AND 86400 % greatest(period_seconds, 1) = 0
), spread AS (
    SELECT grid_id, p, (3600 * hour(ts) + 60 * minute(ts) + second(ts)) // p AS own_bucket,
           (floor(south * num_rows) * num_cols + floor(east * num_cols))::INTEGER AS zone,
           unnest(generate_series(p, floor(wait_time / p)::BIGINT * p, p)) AS eta
    FROM placed WHERE east >= 0 AND east < 1 AND south >= 0 AND south < 1
)
SELECT grid_id, ((own_bucket + (86400 - eta) // p) % (86400 // p))::INTEGER AS time_bucket, zone,
       count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
FROM spread GROUP BY ALL
