WITH limits (name, least_speed, least_temp) AS (VALUES ('old', 1, 60), ('new', 0, 0)),
kept AS (
    SELECT *
    FROM bronze_readings
    JOIN limits ON speed_kmph BETWEEN least_speed AND 250 AND engine_temp_c BETWEEN least_temp AND 120
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, vehicle_id, event_time ORDER BY ingestion_time, speed_kmph, engine_temp_c
    ) = 1
),
windows AS (
    SELECT
        name,
        vehicle_id,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        [avg(speed_kmph), max(engine_temp_c), count(*)] AS metrics
    FROM kept
    GROUP BY ALL
)
SELECT
    window_start::DATE AS event_day,
    count(*) FILTER (was.metrics IS NULL) AS added_windows,
    count(*) FILTER (would.metrics IS NULL) AS removed_windows,
    count(*) FILTER (was.metrics <> would.metrics) AS changed_windows,
    count(*) FILTER (was.metrics = would.metrics) AS unchanged_windows,
    avg(would.metrics[1] - was.metrics[1]) AS avg_speed_shift
FROM (FROM windows WHERE name = 'old') AS was
FULL JOIN (FROM windows WHERE name = 'new') AS would USING (vehicle_id, window_start)
GROUP BY event_day
