-- The typical day of the archive's last seven dates.
WITH span AS (
    SELECT max(ts)::DATE - 6 AS first_date, max(ts)::DATE AS last_date
    FROM events_on_map WHERE source_table = 'archive_lines'
)
SELECT time_bucket, zone,
       count(*) AS ride_count, avg(eta) AS avg_eta, quantile_cont(eta, 0.9) AS p90_eta,
       first_date, last_date
FROM remaining_waits JOIN span ON ts::DATE >= first_date
WHERE source_table = 'archive_lines'
GROUP BY ALL
