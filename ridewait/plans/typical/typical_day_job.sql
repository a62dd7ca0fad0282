-- The typical day of the raw logs, with the key under which each cell is stored.
SELECT '60b-' || time_bucket AS store_key, * EXCLUDE (source_table)
FROM typical_days WHERE source_table = 'log_lines'
