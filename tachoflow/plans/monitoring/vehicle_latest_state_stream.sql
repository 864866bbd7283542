SELECT
    vehicle_id,
    max(event_time) AS last_event_time,
    last(speed_kmph ORDER BY event_time) AS speed_kmph,
    last(engine_temp_c ORDER BY event_time) AS engine_temp_c,
    max(event_time) FILTER (is_geo_valid) AS position_time,
    last(latitude ORDER BY event_time) FILTER (is_geo_valid) AS latitude,
    last(longitude ORDER BY event_time) FILTER (is_geo_valid) AS longitude,
    last(fuel_level_pct ORDER BY event_time) FILTER (fuel_level_pct BETWEEN 0 AND 100) AS fuel_level_pct,
    count(*) AS reading_count
FROM silver_readings
GROUP BY vehicle_id
