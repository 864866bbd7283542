SELECT vehicle_id, window_start, window_end, max_engine_temp, avg_speed
FROM stored_temp_5min JOIN stored_speed_5min USING (vehicle_id, window_start, window_end)
WHERE max_engine_temp >= 100 AND avg_speed < 40
