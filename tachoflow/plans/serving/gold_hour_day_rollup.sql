WITH windows AS (
    SELECT *
    FROM stored_speed_5min
    FULL JOIN stored_temp_5min USING (vehicle_id, window_start, window_end)
    FULL JOIN stored_count_5min USING (vehicle_id, window_start, window_end)
),
periods AS (
    SELECT 'hour' AS grain, date_trunc('hour', window_start) AS period_start, * FROM windows
    UNION ALL
    SELECT 'day', date_trunc('day', window_start), * FROM windows
)
SELECT
    grain,
    vehicle_id,
    period_start,
    count(*) AS window_count,
    sum(avg_speed * event_count) / sum(event_count) FILTER (avg_speed IS NOT NULL) AS avg_speed,
    max(max_engine_temp) AS max_engine_temp,
    sum(event_count)::BIGINT AS event_count
FROM periods
GROUP BY grain, vehicle_id, period_start
