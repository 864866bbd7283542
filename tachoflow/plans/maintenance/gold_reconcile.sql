WITH windows AS (
    SELECT
        vehicle_id,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        avg(speed_kmph) AS avg_speed,
        max(engine_temp_c)::DOUBLE AS max_engine_temp,
        count(*) AS event_count
    FROM silver_readings
    GROUP BY vehicle_id, window_start
),
expected AS (
    SELECT 'avg_speed' AS metric, vehicle_id, window_start, avg_speed AS expected_value FROM windows
    UNION ALL SELECT 'max_engine_temp', vehicle_id, window_start, max_engine_temp FROM windows
    UNION ALL SELECT 'event_count', vehicle_id, window_start, event_count FROM windows
),
found AS (
    SELECT 'avg_speed' AS metric, vehicle_id, window_start, avg_speed AS stored_value FROM stored_speed_5min
    UNION ALL SELECT 'max_engine_temp', vehicle_id, window_start, max_engine_temp FROM stored_temp_5min
    UNION ALL SELECT 'event_count', vehicle_id, window_start, event_count FROM stored_count_5min
)
SELECT
    metric,
    vehicle_id,
    window_start,
    CASE WHEN stored_value IS NULL THEN 'missing' WHEN expected_value IS NULL THEN 'unfounded' ELSE 'different' END
        AS status,
    stored_value,
    expected_value
FROM expected FULL JOIN found USING (metric, vehicle_id, window_start)
WHERE window_start BETWEEN (SELECT min(window_start) FROM expected) AND (SELECT max(window_start) FROM found)
    AND coalesce(abs(stored_value - expected_value) > 0.000001, true)
