WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true) AS starts_trip
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_trip) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM marked
),
trips AS (
    SELECT min(event_time) AS trip_start, max(event_time) AS trip_end FROM numbered GROUP BY vehicle_id, trip
),
steps AS (
    SELECT trip_start AS time, 1 AS step FROM trips
    UNION ALL
    SELECT trip_end, -1 FROM trips
    UNION ALL
    SELECT unnest(range(date_trunc('hour', trip_start) + INTERVAL 1 HOUR, trip_end, INTERVAL 1 HOUR)), 0 FROM trips
),
levels AS (
    SELECT *, sum(step) OVER (ORDER BY time, step DESC ROWS UNBOUNDED PRECEDING) AS level_after FROM steps
)
SELECT
    date_trunc('hour', time) AS hour_start,
    count(*) FILTER (step = 1) AS trips_started,
    count(*) FILTER (step = -1) AS trips_ended,
    max(greatest(level_after, level_after - step))::BIGINT AS peak_vehicles
FROM levels
GROUP BY hour_start
