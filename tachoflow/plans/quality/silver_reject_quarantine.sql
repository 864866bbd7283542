WITH judged AS (
    SELECT
        *,
        CASE
            WHEN vehicle_id IS NULL OR event_time IS NULL OR speed_kmph IS NULL OR engine_temp_c IS NULL
                THEN 'incomplete'
            WHEN speed_kmph <= 0 OR speed_kmph > 250 THEN 'speed'
            WHEN engine_temp_c NOT BETWEEN 60 AND 120 THEN 'temperature'
        END AS broken_rule
    FROM bronze_readings
)
SELECT vehicle_id, event_time, speed_kmph, engine_temp_c, ingestion_time, coalesce(broken_rule, 'repeat') AS reason
FROM judged
QUALIFY broken_rule IS NOT NULL OR row_number() OVER (
    PARTITION BY vehicle_id, event_time, broken_rule ORDER BY ingestion_time, speed_kmph, engine_temp_c
) > 1
