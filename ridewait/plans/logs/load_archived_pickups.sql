-- The pickups among the archived lines, and whether each lies in the folder of its own hour.
SELECT line_id, ts, longitude, latitude, wait_time, zone,
       folder <> strftime(ts, '%Y/%m/%d/%H') AS misfiled
FROM events_on_map JOIN archive_lines ON line_id = row_id WHERE source_table = 'archive_lines'
