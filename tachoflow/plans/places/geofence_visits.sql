WITH located AS (
    SELECT
        vehicle_id,
        event_time,
        latitude AS y,
        longitude AS x,
        row_number() OVER series AS place,
        lead(event_time) OVER series AS next_time
    FROM silver_readings
    WHERE is_geo_valid AND latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
corners AS (
    SELECT
        area_id,
        unnest(polygon) AS corner,
        unnest(polygon[2:] || polygon[:1]) AS onward
    FROM geofences
    WHERE len(polygon) >= 3
),
edges AS (
    SELECT area_id, corner.latitude AS y1, corner.longitude AS x1, onward.latitude AS y2, onward.longitude AS x2
    FROM corners
    QUALIFY bool_and(coalesce(abs(y1) <= 90 AND abs(x1) <= 180, false)) OVER (PARTITION BY area_id)
),
sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM located JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
),
circles AS MATERIALIZED (
    SELECT * FROM geofences
    WHERE polygon IS NULL AND radius_m > 0 AND isfinite(radius_m)
        AND abs(centre_latitude) <= 90 AND abs(centre_longitude) <= 180
),
inside AS (
    SELECT vehicle_id, place, area_id
    FROM sides
    GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER (y1 <= y AND y < y2 AND side > 0 OR y2 <= y AND y < y1 AND side < 0) % 2 = 1
    UNION ALL
    SELECT vehicle_id, place, area_id
    FROM located JOIN circles ON y BETWEEN centre_latitude - radius_m / 1e5 AND centre_latitude + radius_m / 1e5
    WHERE 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(y - centre_latitude) / 2), 2)
        + cos(radians(centre_latitude)) * cos(radians(y)) * pow(sin(radians(x - centre_longitude) / 2), 2)
    ))) <= radius_m
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY vehicle_id, area_id ORDER BY place) AS run
    FROM inside JOIN located USING (vehicle_id, place) JOIN geofences USING (area_id)
)
SELECT
    vehicle_id,
    area_id,
    kind,
    min(event_time) AS entered_at,
    max(event_time) AS last_inside_at,
    last(next_time ORDER BY place) AS exited_at,
    count(*) AS reading_count
FROM runs
GROUP BY vehicle_id, area_id, kind, run
