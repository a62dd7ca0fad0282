-- The staged messages' fields as written, with a colon between date and time.
SELECT replace(f[3], ' ', ':') AS timestamp_text, f[4] AS longitude, f[5] AS latitude,
       f[6] AS wait_time
FROM judged_lines WHERE source_table = 'staged_lines' AND reason IS NULL
