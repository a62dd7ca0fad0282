-- The steps between each ride's successive estimates.
WITH steps AS (
    SELECT ride_id, ts, seq, date_diff('second', lag(ts) OVER ride, ts) AS gap,
           wait_time - lag(wait_time) OVER ride AS change
    FROM (SELECT DISTINCT * FROM messages WHERE msg_type <> 'PKP')
    WINDOW ride AS (PARTITION BY ride_id ORDER BY ts, seq)
    QUALIFY gap IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (change <> 0) OVER (PARTITION BY ride_id ORDER BY ts, seq) AS run
    FROM steps
)
SELECT ride_id, count(*) AS step_count, avg(gap) AS avg_gap, max(gap) AS max_gap,
       sum(greatest(ceil(gap / 2) - 1, 0))::BIGINT AS missed_updates,
       count(*) FILTER (change > 0) AS rise_count, max(frozen) AS longest_freeze
FROM (SELECT *, count(*) FILTER (change = 0) OVER (PARTITION BY ride_id, run) AS frozen FROM runs)
GROUP BY ride_id
