WITH neighbours AS (
    SELECT
        *,
        date_diff('minute', window_start, lead(window_start) OVER series) // 5 AS distance,
        lead(avg_speed) OVER series AS next_speed
    FROM stored_speed_5min
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY window_start)
),
holes AS (
    SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance BETWEEN 2 AND 7
)
SELECT vehicle_id, window_start, window_end, avg_speed, false AS is_filled FROM stored_speed_5min
UNION ALL
SELECT
    vehicle_id,
    window_start + step * INTERVAL 5 MINUTE,
    window_end + step * INTERVAL 5 MINUTE,
    (avg_speed * (distance - step) + next_speed * step) / distance,
    true
FROM holes
