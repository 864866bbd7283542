WITH marked AS (
    SELECT
        *,
        coalesce(
            lag(is_engine_hot) OVER series AND event_time <= lag(event_time) OVER series + INTERVAL 10 MINUTE, false
        )
            AS continues
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS episode
    FROM marked
    WHERE is_engine_hot
)
SELECT
    vehicle_id,
    min(event_time) AS episode_start,
    max(event_time) AS episode_end,
    count(*) AS reading_count,
    max(engine_temp_c) AS peak_temp,
    first(event_time ORDER BY engine_temp_c DESC, event_time) AS peak_time,
    avg(speed_kmph) AS avg_speed
FROM numbered
GROUP BY vehicle_id, episode
