SELECT
    vehicle_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c)::DOUBLE AS max_engine_temp,
    count(*) AS event_count
FROM silver_readings
GROUP BY vehicle_id, window_start
HAVING window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM silver_readings)
