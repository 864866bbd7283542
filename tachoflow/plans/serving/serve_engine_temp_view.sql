SELECT
    vehicle_id, max_engine_temp, window_start, window_end,
    date_diff('minute', window_start, window_end)::INTEGER AS window_minutes
FROM stored_temp_5min
