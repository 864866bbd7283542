SELECT
    'vehicle_speed_5min' AS table_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(avg_speed)::DOUBLE AS metric_sum, min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM stored_speed_5min
UNION ALL
SELECT
    'vehicle_engine_temp_5min' AS table_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(max_engine_temp)::DOUBLE AS metric_sum,
    min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM stored_temp_5min
UNION ALL
SELECT
    'vehicle_event_count_5min' AS table_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(event_count)::DOUBLE AS metric_sum, min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM stored_count_5min
