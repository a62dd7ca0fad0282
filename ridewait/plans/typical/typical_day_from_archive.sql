-- The typical day of the JSON archive.
SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'archive_lines'
