-- A spell is a run of readings that are not cool, together with the cool one that ends it.
WITH marked AS (
    SELECT
        *,
        count(*) FILTER (engine_temp_c < 95) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell,
        count(*) FILTER (engine_temp_c >= 100) OVER (series ROWS 2 PRECEDING) = 3 AS is_third_hot
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
raised AS (
    SELECT *, min(event_time) FILTER (is_third_hot) OVER (PARTITION BY vehicle_id, spell) AS raised_at FROM marked
)
SELECT
    vehicle_id,
    raised_at,
    min(event_time) FILTER (engine_temp_c < 95) AS cleared_at,
    count(*) FILTER (engine_temp_c >= 95) AS reading_count,
    max(engine_temp_c) AS peak_temp
FROM raised
WHERE event_time >= raised_at
GROUP BY vehicle_id, raised_at
