-- The typical day of the pickups on the topic.
SELECT * EXCLUDE (source_table) FROM typical_days WHERE source_table = 'topic_records'
