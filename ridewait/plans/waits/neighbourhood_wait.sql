-- Each zone with the rides of all zones at most one row and one column away.
SELECT centre::INTEGER AS zone, hour(ts)::INTEGER AS hour_of_day,
       count(*) FILTER (r.zone = centre) AS own_count,
       avg(wait_time) FILTER (r.zone = centre) AS own_avg_wait, count(*) AS block_count,
       avg(wait_time) AS block_avg_wait, quantile_cont(wait_time, 0.9) AS block_p90_wait
FROM range(400) zones (centre) JOIN zoned_rides r
  ON abs(r.zone // 20 - centre // 20) <= 1 AND abs(r.zone % 20 - centre % 20) <= 1
GROUP BY centre, hour_of_day
