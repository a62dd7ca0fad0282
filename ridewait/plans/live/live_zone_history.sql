-- The live view at the end of each minute in which a message arrived.
FROM minute_views
