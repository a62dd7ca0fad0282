-- The typical day of the stored log.
SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'ride_messages'
