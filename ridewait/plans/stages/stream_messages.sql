-- The messages of the topic; only requests and updates have an eta.
SELECT record_no, ride_id, msg_type, zone, CASE WHEN msg_type <> 'PKP' THEN wait_time END AS eta
FROM topic_messages
