WITH fresh AS (
    SELECT
        vehicle_id,
        count(*) AS event_count,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM silver_readings
    GROUP BY vehicle_id, window_start
)
SELECT vehicle_id, coalesce(fresh.event_count, old.event_count) AS event_count, window_start, window_end
FROM fresh FULL JOIN stored_count_5min AS old USING (vehicle_id, window_start, window_end)
