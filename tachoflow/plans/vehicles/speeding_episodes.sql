WITH marked AS (
    SELECT
        *,
        coalesce(
            lag(speed_kmph) OVER series <= 120 OR event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true
        ) AS starts
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS episode FROM marked
)
SELECT
    vehicle_id,
    min(event_time) AS episode_start,
    max(event_time) AS episode_end,
    count(*) AS reading_count,
    max(speed_kmph) AS top_speed,
    avg(speed_kmph - 120) AS avg_excess
FROM numbered
WHERE speed_kmph > 120
GROUP BY vehicle_id, episode
HAVING count(*) >= 2
