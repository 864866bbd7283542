SELECT
    vehicle_id, avg_speed, window_start, window_end,
    date_diff('minute', window_start, window_end)::INTEGER AS window_minutes
FROM stored_speed_5min
