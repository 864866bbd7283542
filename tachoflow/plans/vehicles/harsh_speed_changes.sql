WITH pairs AS (
    SELECT
        *,
        lag(speed_kmph) OVER series AS previous_speed,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 1e6 AS gap_sec
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT
    vehicle_id,
    event_time,
    CASE WHEN speed_kmph < previous_speed THEN 'braking' ELSE 'acceleration' END AS kind,
    previous_speed,
    speed_kmph,
    (speed_kmph - previous_speed) / gap_sec AS kmph_per_sec
FROM pairs
WHERE gap_sec BETWEEN 1 AND 10 AND abs(kmph_per_sec) >= 8
