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
SELECT vehicle_id, event_time, speed_kmph, engine_temp_c, ingestion_time, ingestion_delay_sec, false AS is_added
FROM silver_readings
UNION ALL
SELECT
    vehicle_id, event_time, speed_kmph, engine_temp_c, ingestion_time,
    epoch(date_trunc('second', ingestion_time))::BIGINT - epoch(date_trunc('second', event_time))::BIGINT,
    true
FROM kept ANTI JOIN silver_readings USING (vehicle_id, event_time)
