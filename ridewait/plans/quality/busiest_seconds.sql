-- The fifty busiest seconds.
SELECT (row_number() OVER (ORDER BY count(*) DESC, ts))::INTEGER AS place, ts,
       count(*) AS message_count
FROM messages GROUP BY ts QUALIFY place <= 50
