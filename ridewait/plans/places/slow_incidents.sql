-- Every slow spot with all the spots that chains of touching spots reach from it.
WITH RECURSIVE spots AS (
    SELECT date_trunc('hour', ts) AS hour_start, zone, count(*) AS ride_count,
           row_number() OVER (ORDER BY hour_start, zone) AS spot
    FROM zoned_rides GROUP BY hour_start, zone HAVING avg(wait_time) > 450
), touches AS (
    SELECT a.spot AS here, b.spot AS there
    FROM spots a JOIN spots b
      ON b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
    WHERE abs(date_diff('hour', a.hour_start, b.hour_start))
        + abs(a.zone // 20 - b.zone // 20) + abs(a.zone % 20 - b.zone % 20) = 1
), reach (origin, here) AS (
    SELECT spot, spot FROM spots
    UNION
    SELECT origin, there FROM reach JOIN touches USING (here)
)
SELECT a.hour_start, a.zone, a.ride_count, min(b.hour_start) AS incident_hour,
       arg_min(b.zone, b.spot) AS incident_zone, count(*) AS incident_spots,
       sum(b.ride_count)::BIGINT AS incident_rides
FROM reach JOIN spots a ON a.spot = origin JOIN spots b ON b.spot = here
GROUP BY ALL
