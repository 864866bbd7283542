WITH judged AS (
    SELECT
        *,
        CASE
            WHEN coalesce(vehicle_id, producer_id) IS NULL AND event_time IS NULL
                AND coalesce(speed_kmph, engine_temp_c, fuel_level_pct, latitude, longitude) IS NULL THEN 'unreadable'
            WHEN vehicle_id IS NULL OR event_time IS NULL OR speed_kmph IS NULL OR engine_temp_c IS NULL
                THEN 'incomplete'
            WHEN speed_kmph = 0 THEN 'standing'
            WHEN speed_kmph < 0 OR speed_kmph > 250 THEN 'bad_speed'
            WHEN engine_temp_c NOT BETWEEN 60 AND 120 THEN 'bad_temp'
            ELSE 'valid'
        END AS class
    FROM bronze_readings
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, event_time, class ORDER BY ingestion_time) AS copy FROM judged
)
SELECT
    date_trunc('hour', ingestion_time) AS load_hour,
    count(*) AS total_rows,
    count(*) FILTER (class = 'unreadable') AS unreadable_rows,
    count(*) FILTER (class = 'incomplete') AS incomplete_rows,
    count(*) FILTER (class = 'standing') AS standing_rows,
    count(*) FILTER (class = 'bad_speed') AS bad_speed_rows,
    count(*) FILTER (class = 'bad_temp') AS bad_temp_rows,
    count(*) FILTER (class = 'valid' AND copy > 1) AS repeated_rows,
    count(*) FILTER (class = 'valid' AND copy = 1) AS accepted_rows
FROM ranked
GROUP BY load_hour
