-- The cells of the raw logs, those of the archive that they do not replace, and the last known view.
SELECT store_key, zone::VARCHAR AS zone_field, ride_count,
       avg_eta::VARCHAR::DECIMAL(18, 6)::DOUBLE AS avg_eta,
       p90_eta::VARCHAR::DECIMAL(18, 6)::DOUBLE AS p90_eta
FROM (
    SELECT '60b-' || time_bucket AS store_key, zone, ride_count, avg_eta, p90_eta
    FROM typical_days WHERE source_table IN ('archive_lines', 'log_lines')
    QUALIFY source_table = max(source_table) OVER (PARTITION BY time_bucket, zone)
    UNION ALL
    SELECT 'current', zone, ride_count, avg_eta, p90_eta FROM last_known_view
)
