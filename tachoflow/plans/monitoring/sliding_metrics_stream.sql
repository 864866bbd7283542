WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - unnest([0, 1, 2]) * INTERVAL 5 MINUTE AS window_start
    FROM silver_readings
)
SELECT
    vehicle_id,
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c) AS max_engine_temp,
    count(*) AS event_count
FROM placed
GROUP BY vehicle_id, window_start
