-- The open rides of each zone by whole minutes left, and the share due by the end of each.
SELECT zone, floor(eta / 60)::INTEGER AS eta_minutes, count(*) AS ride_count,
       sum(ride_count) OVER (PARTITION BY zone ORDER BY eta_minutes)
           / sum(ride_count) OVER (PARTITION BY zone) AS share_due
FROM open_rides WHERE zone IS NOT NULL GROUP BY zone, eta_minutes
