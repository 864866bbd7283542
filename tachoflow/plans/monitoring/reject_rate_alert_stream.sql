SELECT
    producer_id,
    time_bucket(INTERVAL 5 MINUTE, ingestion_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS row_count,
    count(*) - count(*) FILTER (
        vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
    ) AS invalid_count,
    invalid_count / row_count AS invalid_share
FROM bronze_readings
GROUP BY producer_id, window_start
HAVING row_count >= 10 AND invalid_share > 0.5
