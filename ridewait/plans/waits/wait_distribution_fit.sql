-- Each zone's Kolmogorov-Smirnov distances from two exponential distributions.
WITH ranked AS (
    SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY wait_time) AS i,
           count(*) OVER (PARTITION BY zone) AS n, avg(wait_time) OVER (PARTITION BY zone) AS m,
           1 - exp(-wait_time / 300) AS assumed, 1 - exp(-wait_time / nullif(m, 0)) AS fitted
    FROM zoned_rides
)
SELECT zone, count(*) AS ride_count, max(m) AS avg_wait,
       max(greatest(i / n - assumed, assumed - (i - 1) / n)) AS ks_assumed,
       max(greatest(i / n - fitted, fitted - (i - 1) / n)) AS ks_fitted
FROM ranked GROUP BY zone
