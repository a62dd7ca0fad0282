-- A stop and restart leaves the same open rides as an unbroken run.
FROM open_rides
