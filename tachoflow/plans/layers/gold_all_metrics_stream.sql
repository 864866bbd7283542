WITH fresh AS (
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
old AS (
    SELECT vehicle_id, window_start, window_end, avg_speed, max_engine_temp, event_count
    FROM stored_speed_5min
    FULL JOIN stored_temp_5min USING (vehicle_id, window_start, window_end)
    FULL JOIN stored_count_5min USING (vehicle_id, window_start, window_end)
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM old ANTI JOIN fresh USING (vehicle_id, window_start, window_end)
