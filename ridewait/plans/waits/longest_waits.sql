-- The ten longest waits of each zone.
SELECT zone, (row_number() OVER longest)::INTEGER AS place, ride_id, ts AS pickup_ts, wait_time
FROM zoned_rides WINDOW longest AS (PARTITION BY zone ORDER BY wait_time DESC, ts, ride_id)
QUALIFY place <= 10
