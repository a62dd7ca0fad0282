-- The seconds with the greatest number of staged messages.
SELECT ts, count(*) AS message_count
FROM staged_messages GROUP BY ts QUALIFY message_count = max(message_count) OVER ()
