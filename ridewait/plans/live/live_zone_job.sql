-- The live view after the last record.
SELECT 'current' AS store_key, * FROM live_view
