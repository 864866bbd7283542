SELECT
    vehicle_id, event_count, window_start, window_end,
    date_diff('minute', window_start, window_end)::INTEGER AS window_minutes
FROM stored_count_5min
