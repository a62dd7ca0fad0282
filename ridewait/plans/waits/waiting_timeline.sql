-- The rides waiting at each whole minute.
SELECT minute_start, zone, count(*) AS ride_count,
       avg(date_diff('second', minute_start, ts)) AS avg_remaining,
       quantile_cont(date_diff('second', minute_start, ts), 0.9) AS p90_remaining,
       max(date_diff('second', start_ts, minute_start))::INTEGER AS longest_so_far
FROM (
    SELECT *, unnest(range(date_trunc('minute', start_ts), ts, INTERVAL 1 MINUTE)) AS minute_start
    FROM zoned_rides
)
WHERE minute_start >= start_ts
GROUP BY minute_start, zone
