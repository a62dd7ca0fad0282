-- The messages after which a ride's state differs from before.
SELECT record_no, ride_id, ts,
       CASE WHEN NOT is_open THEN 'closed' WHEN was_open THEN 'moved' ELSE 'opened' END
           AS change_type,
       old_zone, ride_zone AS new_zone
FROM (
    SELECT *, lag(is_open, 1, false) OVER ride AS was_open, lag(ride_zone) OVER ride AS old_zone
    FROM ride_states WINDOW ride AS (PARTITION BY ride_id ORDER BY arrival)
)
WHERE is_open <> was_open OR ride_zone IS DISTINCT FROM old_zone
