-- The log lines that are not headers.
SELECT log_lines.* FROM log_lines JOIN judged_lines ON row_id = line_id
WHERE source_table = 'log_lines' AND reason IS DISTINCT FROM 'header'
