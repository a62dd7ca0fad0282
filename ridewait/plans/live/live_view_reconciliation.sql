-- Every ride that is shown or truly waiting at the end of each minute with a message.
WITH minutes AS (
    SELECT DISTINCT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS minute_end
    FROM topic_messages
), pickups AS (
    SELECT ride_id, ts AS pickup_ts, zone, ts - to_seconds(floor(wait_time)) AS start_ts
    FROM topic_messages WHERE msg_type = 'PKP'
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ts, record_no) = 1
), shown AS (
    SELECT minute_end, ride_zone AS zone, ride_id, wait_time AS eta, pickup_ts
    FROM minutes
    JOIN ride_states
      ON arrived_at < minute_end AND minute_end <= coalesce(replaced_at, TIMESTAMP 'infinity')
    LEFT JOIN pickups USING (ride_id)
    WHERE ride_zone IS NOT NULL
), waiting AS (
    SELECT minute_end, zone, ride_id, date_diff('second', minute_end, pickup_ts) AS seconds_left
    FROM minutes JOIN pickups ON start_ts <= minute_end AND minute_end < pickup_ts
    WHERE zone IS NOT NULL
)
SELECT minute_end - INTERVAL 1 MINUTE AS minute_start, zone,
       count(eta) AS shown_count, count(seconds_left) AS true_count,
       count(seconds_left) FILTER (eta IS NULL) AS missed_count,
       count(eta) FILTER (pickup_ts <= minute_end) AS ghost_count,
       count(eta) FILTER (pickup_ts IS NULL) AS unresolved_count,
       avg(eta) AS shown_avg_eta, avg(seconds_left) AS true_avg_eta
FROM shown FULL JOIN waiting USING (minute_end, zone, ride_id)
GROUP BY minute_end, zone
