WITH valid AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
)
SELECT
    vehicle_id,
    producer_id,
    event_time,
    speed_kmph::DOUBLE AS speed_kmph,
    round(speed_kmph * 0.277778, 2)::DOUBLE AS speed_mps,
    speed_kmph > 5 AS is_vehicle_moving,
    engine_temp_c::DOUBLE AS engine_temp_c,
    engine_temp_c >= 100 AS is_engine_hot,
    fuel_level_pct,
    latitude,
    longitude,
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS is_geo_valid,
    ingestion_time,
    epoch(date_trunc('second', ingestion_time))::BIGINT - epoch(date_trunc('second', event_time))::BIGINT
        AS ingestion_delay_sec
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, event_time
    ORDER BY ingestion_time, speed_kmph, engine_temp_c, fuel_level_pct NULLS FIRST,
        latitude NULLS FIRST, longitude NULLS FIRST, producer_id NULLS FIRST
) = 1
