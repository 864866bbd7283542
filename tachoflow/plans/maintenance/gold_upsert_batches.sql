SELECT vehicle_id, avg_speed, window_start, window_end, batch_id AS last_batch_id
FROM (SELECT * FROM speed_updates UNION ALL BY NAME SELECT * FROM stored_speed_5min)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, window_start, window_end ORDER BY batch_id DESC NULLS LAST) = 1
