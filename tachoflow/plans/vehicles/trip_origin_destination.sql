WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true) AS starts_trip
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_trip) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM marked
),
trips AS (
    SELECT
        vehicle_id,
        floor(first(latitude ORDER BY event_time) * 100)::INTEGER AS from_lat_cell,
        floor(first(longitude ORDER BY event_time) * 100)::INTEGER AS from_lon_cell,
        floor(last(latitude ORDER BY event_time) * 100)::INTEGER AS to_lat_cell,
        floor(last(longitude ORDER BY event_time) * 100)::INTEGER AS to_lon_cell,
        (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_sec
    FROM numbered
    WHERE is_geo_valid
    GROUP BY vehicle_id, trip
    HAVING count(*) >= 2
)
SELECT
    from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell,
    count(*) AS trip_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    avg(duration_sec) AS avg_duration_sec
FROM trips
GROUP BY ALL
