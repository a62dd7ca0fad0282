-- The final live view as texts, rounded half up to six decimals.
SELECT 'current' AS store_key, zone::VARCHAR AS zone_field,
       ride_count || ',' || array_to_string([
           regexp_replace(round(v::VARCHAR::DECIMAL(30, 20), 6)::VARCHAR, '0{1,5}$', '')
           FOR v IN [avg_eta, p90_eta]
       ], ',') AS stats_text
FROM live_view
