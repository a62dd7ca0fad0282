-- Every trip with its recorded or imputed wait.
SELECT trip_id, pickup_ts, pickup_longitude AS longitude, pickup_latitude AS latitude,
       trip_wait AS wait_time, imputed
FROM trips
