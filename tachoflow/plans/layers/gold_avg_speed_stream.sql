WITH fresh AS (
    SELECT
        vehicle_id,
        avg(speed_kmph) AS avg_speed,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM silver_readings
    GROUP BY vehicle_id, window_start
)
SELECT vehicle_id, coalesce(fresh.avg_speed, old.avg_speed) AS avg_speed, window_start, window_end
FROM fresh FULL JOIN stored_speed_5min AS old USING (vehicle_id, window_start, window_end)
