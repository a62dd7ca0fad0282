-- The last known numbers of every zone.
FROM last_known_view
