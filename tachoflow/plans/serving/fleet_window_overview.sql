SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(DISTINCT vehicle_id) AS active_vehicles,
    count(DISTINCT vehicle_id) FILTER (is_vehicle_moving) AS moving_vehicles,
    count(DISTINCT vehicle_id) FILTER (is_engine_hot) AS hot_vehicles,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c) AS max_engine_temp,
    count(*) AS event_count,
    first(vehicle_id ORDER BY engine_temp_c DESC, vehicle_id) AS hottest_vehicle_id
FROM silver_readings
GROUP BY window_start
