-- The points with at least one in five hundred of the pickups.
SELECT longitude, latitude, zone, count(*) AS pickup_estimate
FROM messages WHERE msg_type = 'PKP' AND zone IS NOT NULL
GROUP BY longitude, latitude, zone
QUALIFY 500 * pickup_estimate >= sum(pickup_estimate) OVER ()
