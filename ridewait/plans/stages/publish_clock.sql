-- The greatest bucket among the messages that arrived before midnight, and among the others.
SELECT batch_id, max(bucket) AS time_bucket
FROM topic_messages JOIN (
    SELECT record_no,
           dense_rank() OVER (ORDER BY arrived_at >= TIMESTAMP '2013-01-30') - 1 AS batch_id
    FROM topic_records
) USING (record_no)
GROUP BY batch_id
