-- Pickups and drop-offs by zone and hour.
SELECT *, dropoff_count - pickup_count AS net_cars,
       (sum(net_cars) OVER (PARTITION BY zone, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS net_since_midnight
FROM (
    SELECT zone, date_trunc('hour', ts) AS hour_start,
           count(*) FILTER (source_table = 'trip_pickups') AS pickup_count,
           count(*) FILTER (source_table = 'trip_dropoffs') AS dropoff_count
    FROM events_on_map
    WHERE source_table IN ('trip_pickups', 'trip_dropoffs') AND zone IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
