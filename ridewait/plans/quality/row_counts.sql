-- All and usable rows of the trips and of each kind of staged line.
SELECT 'trips' AS input_name, (SELECT count(*) FROM taxi_trips) AS row_count,
       (SELECT count(*) FROM trips) AS usable_count
UNION ALL
SELECT kind, count(line_id), count(row_id)
FROM (VALUES ('request'), ('eta'), ('pickup')) kinds (kind)
LEFT JOIN staged_lines USING (kind) LEFT JOIN staged_messages ON row_id = line_id
GROUP BY kind
