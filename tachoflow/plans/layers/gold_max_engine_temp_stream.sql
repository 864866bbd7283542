WITH fresh AS (
    SELECT
        vehicle_id,
        max(engine_temp_c) AS max_engine_temp,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM silver_readings
    GROUP BY vehicle_id, window_start
)
SELECT vehicle_id, coalesce(fresh.max_engine_temp, old.max_engine_temp) AS max_engine_temp, window_start, window_end
FROM fresh FULL JOIN stored_temp_5min AS old USING (vehicle_id, window_start, window_end)
