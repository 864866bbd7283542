WITH located AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time) AS place
    FROM silver_readings
    WHERE is_geo_valid AND latitude IS NOT NULL AND longitude IS NOT NULL
),
cells AS (
    SELECT floor(latitude * 100)::INT AS lat_cell, floor(longitude * 100)::INT AS lon_cell
    FROM located
    WHERE NOT is_vehicle_moving
    GROUP BY ALL
    HAVING count(*) >= 5
),
spots AS (
    SELECT lat_cell || ':' || lon_cell AS fence_id, (lat_cell + 0.5e0) / 100 AS north, (lon_cell + 0.5e0) / 100 AS east
    FROM cells
),
inside AS (
    SELECT *, place - row_number() OVER (PARTITION BY vehicle_id, fence_id ORDER BY event_time) AS visit
    FROM located JOIN spots ON latitude BETWEEN north - 0.01 AND north + 0.01
    WHERE 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(latitude - north) / 2), 2)
        + cos(radians(north)) * cos(radians(latitude)) * pow(sin(radians(longitude - east) / 2), 2)
    ))) <= 0.8
)
SELECT vehicle_id, fence_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS reading_count
FROM inside
GROUP BY vehicle_id, fence_id, visit
