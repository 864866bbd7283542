WITH counts AS (
    SELECT
        count(*) FILTER (
            vehicle_id IS NULL OR event_time IS NULL OR speed_kmph IS NULL OR engine_temp_c IS NULL
        ) AS required_fields,
        count(*) FILTER (speed_kmph <= 0 OR speed_kmph > 250) AS speed_range,
        count(*) FILTER (engine_temp_c NOT BETWEEN 60 AND 120) AS temperature_range,
        count(*) FILTER (speed_mps IS DISTINCT FROM round(speed_kmph * 0.277778, 2)) AS speed_mps,
        count(*) FILTER (is_vehicle_moving IS DISTINCT FROM (speed_kmph > 5)) AS is_vehicle_moving,
        count(*) FILTER (is_engine_hot IS DISTINCT FROM (engine_temp_c >= 100)) AS is_engine_hot,
        count(*) FILTER (
            is_geo_valid IS DISTINCT FROM (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
        ) AS is_geo_valid,
        count(*) FILTER (
            ingestion_delay_sec IS DISTINCT FROM (floor(epoch(ingestion_time)) - floor(epoch(event_time)))
        ) AS ingestion_delay_sec,
        count(*) - count(DISTINCT (vehicle_id, event_time)) AS unique_key
    FROM silver_readings
)
UNPIVOT counts ON COLUMNS(*) INTO NAME promise VALUE broken_rows
