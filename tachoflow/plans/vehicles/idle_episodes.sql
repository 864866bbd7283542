WITH kept AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmph BETWEEN 0 AND 250
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY ingestion_time, speed_kmph) = 1
),
marked AS (
    SELECT
        *,
        coalesce(
            lag(speed_kmph = 0) OVER series AND event_time <= lag(event_time) OVER series + INTERVAL 10 MINUTE, false
        )
            AS continues
    FROM kept
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS episode
    FROM marked
    WHERE speed_kmph = 0
)
SELECT
    vehicle_id,
    min(event_time) AS idle_start,
    max(event_time) AS idle_end,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS idle_sec,
    count(*) AS reading_count
FROM numbered
GROUP BY vehicle_id, episode
HAVING idle_sec >= 120
