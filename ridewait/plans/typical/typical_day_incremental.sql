-- However the log is cut into loads, the result is that of all its pickups taken at once.
SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'ride_messages'
