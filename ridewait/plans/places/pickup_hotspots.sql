-- Every dense tile with all the tiles that chains of dense neighbours reach from it.
WITH RECURSIVE tiles AS (
    SELECT (200 * floor(y * 200) + floor(x * 200))::INTEGER AS tile, count(*) AS ride_count,
           sum(wait_time) AS total_wait
    FROM zoned_rides GROUP BY tile
    QUALIFY ride_count >= 2 AND 10000 * ride_count >= sum(ride_count) OVER ()
), touches AS (
    SELECT a.tile AS here, b.tile AS there
    FROM tiles a JOIN tiles b
      ON abs(a.tile // 200 - b.tile // 200) <= 1 AND abs(a.tile % 200 - b.tile % 200) <= 1
), reach (origin, here) AS (
    SELECT tile, tile FROM tiles
    UNION
    SELECT origin, there FROM reach JOIN touches USING (here)
)
SELECT a.tile, a.ride_count, min(b.tile) AS hotspot_id, count(*)::INTEGER AS hotspot_tiles,
       sum(b.ride_count)::BIGINT AS hotspot_rides,
       sum(b.total_wait) / sum(b.ride_count) AS hotspot_avg_wait
FROM reach JOIN tiles a ON a.tile = origin JOIN tiles b ON b.tile = here
GROUP BY a.tile, a.ride_count
