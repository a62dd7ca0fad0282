-- The trips that equal one with a smaller id in times, points, passengers and distance.
SELECT trip_id, min(trip_id) OVER same_trip AS original_id, count(*) OVER same_trip AS copy_count,
       pickup_ts
FROM trips
WINDOW same_trip AS (
    PARTITION BY pickup_ts, dropoff_datetime, passenger_count, trip_distance,
                 pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
)
QUALIFY trip_id > original_id
