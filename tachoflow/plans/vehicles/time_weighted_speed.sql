WITH holds AS (
    SELECT
        *,
        least(lead(event_time) OVER series, event_time + INTERVAL 60 SECOND) AS held_until,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS own_window
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
candidates AS (
    SELECT *, unnest([own_window, own_window + INTERVAL 5 MINUTE]) AS window_start FROM holds
),
parts AS (
    SELECT
        *,
        window_start + INTERVAL 5 MINUTE AS window_end,
        (epoch_us(least(held_until, window_end)) - epoch_us(greatest(event_time, window_start))) / 1e6 AS held_sec
    FROM candidates
)
SELECT
    vehicle_id,
    window_start,
    window_end,
    sum(held_sec) AS covered_sec,
    sum(speed_kmph * held_sec) / sum(held_sec) AS weighted_speed
FROM parts
WHERE held_sec > 0
GROUP BY ALL
