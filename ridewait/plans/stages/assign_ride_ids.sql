-- The day's trips with their ride ids.
SELECT trip_id, pickup_ts, longitude, latitude, wait_time, imputed, request_ts, ride_id
FROM day_rides
