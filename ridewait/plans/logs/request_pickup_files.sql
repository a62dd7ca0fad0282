-- A request and a pickup for each ride of the day.
SELECT ride_id, 'REQ' AS msg_type, request_ts AS ts, longitude, latitude, wait_time FROM day_rides
UNION ALL
SELECT ride_id, 'PKP', pickup_ts, longitude, latitude, wait_time FROM day_rides
