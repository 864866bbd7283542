WITH dated AS (
    SELECT 'bronze_readings' AS table_name, vehicle_id, ingestion_time AS row_time FROM bronze_readings
    UNION ALL
    SELECT 'silver_readings', vehicle_id, ingestion_time FROM silver_readings
    UNION ALL
    SELECT 'stored_speed_5min', vehicle_id, window_start FROM stored_speed_5min
    UNION ALL
    SELECT 'stored_temp_5min', vehicle_id, window_start FROM stored_temp_5min
    UNION ALL
    SELECT 'stored_count_5min', vehicle_id, window_start FROM stored_count_5min
),
judged AS (
    SELECT *, coalesce(regexp_full_match(vehicle_id, ' *[Vv]20000(03|18|26) *'), false) AS is_erased FROM dated
)
SELECT
    table_name,
    row_time::DATE AS row_day,
    count(*) FILTER (is_erased) AS erased_rows,
    count(*) FILTER (NOT is_erased) AS kept_rows,
    count(DISTINCT vehicle_id) FILTER (NOT is_erased) AS kept_vehicles
FROM judged
GROUP BY ALL
