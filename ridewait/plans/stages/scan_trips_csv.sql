-- The columns of the trip table that make a ride, as they come out of a CSV file.
SELECT trip_id,
       nullif(regexp_replace(pickup_datetime, '[\r\n]', '\\n', 'g'), '') AS pickup_datetime,
       pickup_longitude, pickup_latitude, wait_time
FROM taxi_trips
