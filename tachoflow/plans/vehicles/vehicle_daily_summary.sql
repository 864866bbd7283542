WITH pauses AS (
    SELECT *, (epoch_us(lead(event_time) OVER series) - epoch_us(event_time)) / 1e6 AS pause_sec
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
durations AS (
    SELECT *, CASE WHEN pause_sec <= 600 THEN pause_sec ELSE 0 END AS duration_sec FROM pauses
)
SELECT
    vehicle_id,
    event_time::DATE AS event_day,
    count(*) AS reading_count,
    max(speed_kmph) AS max_speed,
    max(engine_temp_c) AS max_engine_temp,
    sum(duration_sec) AS active_sec,
    coalesce(sum(duration_sec) FILTER (is_vehicle_moving), 0) AS moving_sec,
    coalesce(sum(duration_sec) FILTER (is_engine_hot), 0) AS hot_sec,
    sum(speed_kmph * duration_sec / 3600) AS distance_km
FROM durations
GROUP BY vehicle_id, event_day
