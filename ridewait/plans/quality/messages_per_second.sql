-- The messages of each second, in all and by type.
SELECT ts, count(*) AS message_count, count(*) FILTER (msg_type = 'REQ') AS request_count,
       count(*) FILTER (msg_type = 'ETA') AS update_count,
       count(*) FILTER (msg_type = 'PKP') AS pickup_count
FROM messages GROUP BY ts
