SELECT
    vehicle_id,
    event_time,
    count(*) AS copies,
    count(DISTINCT (speed_kmph, engine_temp_c, fuel_level_pct, latitude, longitude)) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [speed_kmph]) > 1 THEN 'speed_kmph' END,
        CASE WHEN count(DISTINCT [engine_temp_c]) > 1 THEN 'engine_temp_c' END,
        CASE WHEN count(DISTINCT [fuel_level_pct]) > 1 THEN 'fuel_level_pct' END,
        CASE WHEN count(DISTINCT [latitude]) > 1 THEN 'latitude' END,
        CASE WHEN count(DISTINCT [longitude]) > 1 THEN 'longitude' END
    ) AS differing_columns,
    min(ingestion_time) AS first_ingestion,
    max(ingestion_time) AS last_ingestion
FROM bronze_readings
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY vehicle_id, event_time
HAVING versions > 1
