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
limits AS (
    SELECT table_name, (SELECT max(row_time)::DATE FROM dated) - (keep_days - 1) AS keep_from
    FROM (
        VALUES
            ('bronze_readings', 1),
            ('silver_readings', 4),
            ('stored_speed_5min', 10),
            ('stored_temp_5min', 10),
            ('stored_count_5min', 10)
    ) AS periods (table_name, keep_days)
),
judged AS (
    SELECT *, row_time::DATE >= keep_from AS is_kept FROM limits LEFT JOIN dated USING (table_name)
)
SELECT
    table_name,
    keep_from,
    count(*) FILTER (NOT is_kept) AS removed_rows,
    count(*) FILTER (is_kept) AS kept_rows,
    count(DISTINCT vehicle_id) FILTER (is_kept) AS kept_vehicles,
    min(row_time) FILTER (is_kept) AS oldest_kept
FROM judged
GROUP BY ALL
