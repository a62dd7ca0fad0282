-- For each ride, the rides of its zone that span its start, and the last to end before it.
WITH ahead AS (
    SELECT r.ride_id, r.zone, r.start_ts, r.wait_time, count(other.ride_id) AS riders_ahead
    FROM zoned_rides r LEFT JOIN zoned_rides other
      ON other.zone = r.zone AND other.start_ts < r.start_ts AND other.ts > r.start_ts
    GROUP BY ALL
), completed AS (
    SELECT zone, arg_max(wait_time, ride_id) AS last_wait, ts AS last_pickup_ts
    FROM zoned_rides GROUP BY zone, ts
)
SELECT ahead.*, last_wait, last_pickup_ts
FROM ahead ASOF LEFT JOIN completed ON completed.zone = ahead.zone AND start_ts > last_pickup_ts
