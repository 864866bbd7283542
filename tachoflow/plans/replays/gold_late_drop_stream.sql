WITH watermarks AS (
    SELECT
        time_bucket(INTERVAL 12 HOUR, ingestion_time) AS delivery_start,
        date_trunc('millisecond', max(max(event_time)) OVER earlier) - INTERVAL 10 MINUTE AS watermark
    FROM silver_readings
    GROUP BY delivery_start
    WINDOW earlier AS (ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kept AS (
    SELECT * FROM silver_readings JOIN watermarks ON delivery_start = time_bucket(INTERVAL 12 HOUR, ingestion_time)
    WHERE watermark IS NULL OR time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE > watermark
)
SELECT
    vehicle_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c)::DOUBLE AS max_engine_temp,
    count(*) AS event_count
FROM kept
GROUP BY vehicle_id, window_start
