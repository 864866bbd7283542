WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 10 MINUTE, true) AS starts_trip
    FROM silver_readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_trip) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM marked
),
pairs AS (
    SELECT
        *,
        lag(latitude) OVER along AS last_latitude,
        lag(longitude) OVER along AS last_longitude,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER along)) / 3600e6 AS hours
    FROM numbered
    WHERE is_geo_valid AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW along AS (PARTITION BY vehicle_id, trip ORDER BY event_time)
),
steps AS (
    SELECT
        vehicle_id,
        event_time,
        hours,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(latitude - last_latitude) / 2), 2)
            + cos(radians(last_latitude)) * cos(radians(latitude))
                * pow(sin(radians(longitude - last_longitude) / 2), 2)
        ))) AS km
    FROM pairs
    WHERE latitude + longitude + last_latitude + last_longitude IS NOT NULL
)
SELECT
    vehicle_id,
    min(event_time) AS trip_start,
    max(event_time) AS trip_end,
    count(*) AS reading_count,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c) AS max_engine_temp,
    coalesce(sum(km) FILTER (km / hours <= 250), 0) AS path_km,
    count(*) FILTER (km / hours > 250) AS skipped_steps
FROM numbered LEFT JOIN steps USING (vehicle_id, event_time)
GROUP BY vehicle_id, trip
