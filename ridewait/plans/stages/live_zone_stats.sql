-- The statistics of the rides that the stored log leaves open.
SELECT zone, count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta
FROM logged_open_rides WHERE zone IS NOT NULL GROUP BY zone
