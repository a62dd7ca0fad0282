-- All staged messages, numbered in the order of the log.
SELECT row_number() OVER (
           ORDER BY ts, list_position(['REQ', 'ETA', 'PKP'], msg_type), ride_id, wait_time,
                    longitude, latitude
       ) - 1 AS seq,
       ride_id, ts, longitude, latitude, wait_time, msg_type
FROM staged_messages
