WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true) AS starts_trip
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_trip) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM marked
),
steps AS (
    SELECT
        *,
        lag(speed_kmph) OVER along * (epoch_us(event_time) - epoch_us(lag(event_time) OVER along)) / 3600e6 AS km,
        round(level - last(level IGNORE NULLS) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 2)
            AS change
    FROM (SELECT *, CASE WHEN fuel_level_pct BETWEEN 0 AND 100 THEN fuel_level_pct END AS level FROM numbered)
    WINDOW along AS (PARTITION BY vehicle_id, trip ORDER BY event_time)
),
legs AS (
    SELECT
        *,
        first(CASE WHEN level IS NOT NULL THEN struct_pack(change) END IGNORE NULLS)
            OVER (along ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_gauged
    FROM steps
    WINDOW along AS (PARTITION BY vehicle_id, trip ORDER BY event_time)
)
SELECT
    vehicle_id,
    min(event_time) AS trip_start,
    max(event_time) AS trip_end,
    sum(km) AS distance_km,
    sum(km) FILTER (abs(next_gauged.change) < 10) AS gauged_km,
    sum(-change) FILTER (abs(change) < 10) AS fuel_used_pct,
    100 * fuel_used_pct / gauged_km AS pct_per_100km,
    count(*) FILTER (abs(change) >= 10) AS level_jumps
FROM legs
GROUP BY vehicle_id, trip
HAVING count(*) > 1
