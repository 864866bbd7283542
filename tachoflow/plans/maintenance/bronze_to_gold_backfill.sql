WITH valid AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_time ORDER BY ingestion_time, speed_kmph, engine_temp_c
    ) = 1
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
