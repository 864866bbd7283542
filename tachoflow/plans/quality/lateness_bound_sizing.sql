WITH valid AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
fronts AS (
    SELECT
        ingestion_time,
        max(max(event_time)) OVER (ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM valid
    GROUP BY ingestion_time
),
lags AS (
    SELECT vehicle_id, event_time, coalesce(epoch_us(front) - epoch_us(event_time), 0) / 60e6 AS minutes_behind
    FROM valid JOIN fronts USING (ingestion_time)
),
readings AS (
    SELECT min(minutes_behind) AS minutes_behind FROM lags GROUP BY vehicle_id, event_time
)
SELECT
    limit_minutes,
    (SELECT count(*) FROM lags WHERE minutes_behind >= limit_minutes) AS late_rows,
    (SELECT count(*) FROM readings WHERE minutes_behind >= limit_minutes) AS lost_readings,
    (SELECT avg((minutes_behind >= limit_minutes)::INTEGER) FROM readings) AS lost_share
FROM unnest([1, 5, 10, 30, 60, 360, 1440]) AS limits (limit_minutes)
