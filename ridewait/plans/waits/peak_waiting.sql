-- The rides waiting in every single second, summarised by zone.
WITH seconds AS (
    SELECT zone, moment, count(*) AS waiting
    FROM (SELECT zone, unnest(range(start_ts, ts, INTERVAL 1 SECOND)) AS moment FROM zoned_rides)
    GROUP BY zone, moment
)
SELECT zone, max(waiting) AS peak_count, first(moment ORDER BY waiting DESC, moment) AS peak_at,
       count(*) AS busy_seconds, sum(waiting)::BIGINT AS rider_seconds
FROM seconds GROUP BY zone
