WITH stored AS (
    SELECT vehicle_id, window_start, 'avg_speed' AS metric, avg_speed AS value FROM stored_speed_5min
    UNION ALL
    SELECT vehicle_id, window_start, 'max_engine_temp', max_engine_temp FROM stored_temp_5min
    UNION ALL
    SELECT vehicle_id, window_start, 'event_count', event_count FROM stored_count_5min
),
computed AS (
    SELECT
        vehicle_id,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        unnest(['avg_speed', 'max_engine_temp', 'event_count']) AS metric,
        unnest([avg(speed_kmph), max(engine_temp_c), count(*)]) AS value
    FROM silver_readings
    GROUP BY vehicle_id, window_start
),
stages AS (
    SELECT 'before' AS stage, * FROM stored
    UNION ALL
    SELECT 'after', * FROM computed
    UNION ALL
    SELECT 'after', * FROM stored ANTI JOIN computed USING (vehicle_id, window_start, metric)
)
SELECT
    stage,
    metric,
    date_trunc('hour', window_start) AS hour_start,
    count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    sum(value) AS metric_sum
FROM stages
GROUP BY ALL
