SELECT
    vehicle_id, window_start, window_end, avg_speed, max_engine_temp, event_count,
    date_diff('minute', window_start, window_end)::INTEGER AS window_minutes,
    avg_speed IS NOT NULL AND max_engine_temp IS NOT NULL AND event_count IS NOT NULL AS is_complete
FROM stored_speed_5min
FULL JOIN stored_temp_5min USING (vehicle_id, window_start, window_end)
FULL JOIN stored_count_5min USING (vehicle_id, window_start, window_end)
