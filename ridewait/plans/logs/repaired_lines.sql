-- The pieces of rejected lines that are messages once their slips are mended.
WITH mended AS (
    SELECT source_table, row_id,
           raw_line.translate('abcdefghijklmnopqrstuvwxyz−"', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-')
               .regexp_replace('(\d)T(\d)', '\1 \2', 'g')
               .regexp_replace(' *, *', ',', 'g')
               .regexp_replace(',(REQ|ETA|PKP)(\d)', ',\1' || chr(10) || '\2', 'g')
               .string_split(chr(10)) AS lines
    FROM judged_lines WHERE source_table IN ('log_lines', 'topic_records') AND reason <> 'header'
), pieces AS (
    SELECT source_table, row_id, generate_subscripts(lines, 1) - 1 AS piece,
           string_split(trim(unnest(lines), ' ' || chr(13)), ',') AS f
    FROM mended
)
SELECT source_table, row_id, piece::INTEGER AS piece, try_cast(f[1] AS BIGINT) AS seq,
       try_cast(f[2] AS BIGINT) AS ride_id, try_cast(f[3] AS TIMESTAMP) AS ts,
       try_cast(f[4] AS DOUBLE) AS longitude, try_cast(f[5] AS DOUBLE) AS latitude,
       try_cast(f[6] AS DOUBLE) AS wait_time, f[7] AS msg_type
FROM pieces
WHERE ts IS NOT NULL AND wait_time BETWEEN 0 AND 86400 AND regexp_full_match(
    array_to_string(f, ','),
    '(\d{1,18},){2}\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,'
        || '(-?\d+(\.\d+)?(E[-+]?\d+)?,){3}(REQ|ETA|PKP)'
)
