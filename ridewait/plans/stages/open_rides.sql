-- The rides whose last stored message is not a pickup.
FROM logged_open_rides
