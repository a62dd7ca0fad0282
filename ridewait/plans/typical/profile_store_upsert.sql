-- The cells of the raw logs, and those of the archive that they do not replace.
WITH old AS (
    SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'archive_lines'
), new AS (
    SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'log_lines'
)
SELECT *, 'updated' AS outcome FROM new SEMI JOIN old USING (time_bucket, zone)
UNION ALL
SELECT *, 'added' FROM new ANTI JOIN old USING (time_bucket, zone)
UNION ALL
SELECT *, 'kept' FROM old ANTI JOIN new USING (time_bucket, zone)
