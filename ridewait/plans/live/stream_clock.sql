-- The greatest bucket and time among the messages of each second of arrival.
SELECT date_trunc('second', arrived_at) AS tick, max(bucket) AS time_bucket, max(ts) AS max_ts
FROM topic_messages GROUP BY tick
