WITH valid AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
runs AS (
    SELECT *, ingestion_time < (SELECT date_trunc('day', max(ingestion_time)) FROM bronze_readings) AS in_first_run
    FROM valid
),
timely AS (
    SELECT * FROM runs
    WHERE in_first_run OR coalesce(
        event_time
            > (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM runs WHERE in_first_run),
        true
    )
),
kept AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_time ORDER BY ingestion_time, speed_kmph, engine_temp_c
    ) = 1
)
SELECT vehicle_id, event_time, speed_kmph::DOUBLE AS speed_kmph, engine_temp_c::DOUBLE AS engine_temp_c, ingestion_time
FROM kept
