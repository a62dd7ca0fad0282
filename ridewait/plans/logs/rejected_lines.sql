-- The log lines and payloads that are neither messages nor headers.
SELECT source_table, row_id, reason, raw_line
FROM judged_lines WHERE source_table IN ('log_lines', 'topic_records') AND reason <> 'header'
