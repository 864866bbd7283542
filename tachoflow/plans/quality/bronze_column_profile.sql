WITH cells AS (
    SELECT
        ingestion_time::DATE AS load_day,
        unnest(['speed_kmph', 'engine_temp_c', 'fuel_level_pct', 'latitude', 'longitude']) AS column_name,
        unnest([speed_kmph, engine_temp_c, fuel_level_pct, latitude, longitude]) AS value
    FROM bronze_readings
)
SELECT
    load_day,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS nonfinite_count,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_pop(value) FILTER (isfinite(value)) AS stddev_value
FROM cells
GROUP BY load_day, column_name
