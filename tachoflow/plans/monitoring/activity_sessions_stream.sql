WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true) AS starts_session
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS session FROM marked
)
SELECT
    vehicle_id,
    min(event_time) AS session_start,
    max(event_time) + INTERVAL 10 MINUTE AS session_end,
    count(*) AS reading_count,
    count(*) FILTER (is_engine_hot) AS hot_count,
    avg(speed_kmph) AS avg_speed,
    max(speed_kmph) AS max_speed
FROM numbered
GROUP BY vehicle_id, session
HAVING session_end <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM silver_readings)
