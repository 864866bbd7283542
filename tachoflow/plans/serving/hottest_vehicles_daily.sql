WITH days AS (
    SELECT
        window_start::DATE AS event_day,
        vehicle_id,
        count(*) FILTER (max_engine_temp >= 100) AS hot_windows,
        count(*) AS all_windows,
        max(max_engine_temp) AS peak_temp
    FROM stored_temp_5min
    GROUP BY event_day, vehicle_id
)
SELECT
    event_day,
    (row_number() OVER (PARTITION BY event_day ORDER BY hot_windows DESC, peak_temp DESC, vehicle_id))::INTEGER
        AS place,
    vehicle_id, hot_windows, all_windows, peak_temp
FROM days
WHERE hot_windows > 0
QUALIFY place <= 10
