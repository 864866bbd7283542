WITH pairs AS (
    SELECT *, lag(event_time) OVER series AS previous_time, lag(fuel_level_pct) OVER series AS level_before
    FROM silver_readings
    WHERE fuel_level_pct BETWEEN 0 AND 100
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT
    vehicle_id,
    event_time,
    previous_time,
    CASE WHEN fuel_level_pct > level_before THEN 'refuel' ELSE 'loss' END AS kind,
    level_before,
    fuel_level_pct AS level_after,
    round(fuel_level_pct - level_before, 2) AS change_pct
FROM pairs
WHERE abs(change_pct) >= 10
