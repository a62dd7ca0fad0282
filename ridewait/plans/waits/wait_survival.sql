-- The Kaplan-Meier estimate for each zone of request.
WITH ends AS (
    SELECT ride_id, min(ts) FILTER (msg_type = 'PKP') AS pickup_ts,
           coalesce(pickup_ts, max(ts)) AS end_ts
    FROM messages GROUP BY ride_id
), life_table AS (
    SELECT zone, date_diff('second', ts, end_ts) // 60 AS waited_minutes,
           (sum(count(*)) OVER (PARTITION BY zone ORDER BY waited_minutes DESC))::BIGINT AS at_risk,
           count(pickup_ts) AS picked_up, count(*) - count(pickup_ts) AS lost
    FROM requests JOIN ends USING (ride_id)
    WHERE zone IS NOT NULL AND end_ts >= ts
    GROUP BY zone, waited_minutes
)
SELECT *, product(1 - picked_up / at_risk) OVER (PARTITION BY zone ORDER BY waited_minutes)
              AS still_waiting
FROM life_table
