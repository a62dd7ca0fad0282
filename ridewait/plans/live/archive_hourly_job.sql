-- Every message of the topic with the date and hour under which it is filed.
SELECT record_no, ts::DATE AS archive_date, hour(ts)::INTEGER AS archive_hour,
       seq, ride_id, ts, longitude, latitude, wait_time, msg_type
FROM topic_messages
