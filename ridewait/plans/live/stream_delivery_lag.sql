-- Records, rejects and delays for each shard and minute of arrival.
SELECT shard, date_trunc('minute', arrived_at) AS minute_start, count(*) AS record_count,
       count(*) FILTER (reason <> 'header') AS rejected_count, avg(lag_ms) AS avg_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (lag_ms > 60000) AS late_count
FROM (
    SELECT *, CASE WHEN reason IS NULL
                   THEN floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000)::BIGINT END AS lag_ms
    FROM judged_lines JOIN topic_records ON record_no = row_id
    WHERE source_table = 'topic_records'
)
GROUP BY shard, minute_start
