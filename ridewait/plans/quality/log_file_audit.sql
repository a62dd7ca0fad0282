-- The lines of each file by kind, and the gaps, repeats and steps back among its messages.
WITH lines AS (
    FROM judged_lines JOIN log_lines ON line_id = row_id WHERE source_table = 'log_lines'
), sizes AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (reason = 'header') AS header_count,
           count(*) FILTER (reason <> 'header') AS rejected_count,
           count(*) FILTER (reason IS NULL) AS message_count
    FROM lines GROUP BY file_name
), faults AS (
    SELECT file_name, max(seq) + 1 - count(DISTINCT seq) AS missing,
           count(*) - count(DISTINCT seq) AS repeated, count(*) FILTER (ts < previous_ts) AS back,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM (
        SELECT *, lag(ts) OVER (PARTITION BY file_name ORDER BY line_id) AS previous_ts
        FROM lines WHERE reason IS NULL
    )
    GROUP BY file_name
)
SELECT sizes.*, coalesce(missing, 0) AS missing_count, coalesce(repeated, 0) AS repeated_count,
       coalesce(back, 0) AS backward_count, first_ts, last_ts
FROM sizes LEFT JOIN faults USING (file_name)
