-- The stored messages, numbered in order of time.
SELECT row_number() OVER (
           ORDER BY ts, list_position(['REQ', 'ETA', 'PKP'], msg_type), ride_id, wait_time,
                    longitude NULLS FIRST, latitude NULLS FIRST
       ) - 1 AS seq,
       ride_id, ts, longitude, latitude, wait_time, msg_type
FROM messages
