WITH judged AS (
    SELECT
        *,
        CASE
            WHEN NOT is_geo_valid THEN 'out_of_range'
            WHEN is_geo_valid IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
        END AS fault
    FROM silver_readings
),
pairs AS (
    SELECT
        *,
        lag(latitude) OVER series AS last_latitude,
        lag(longitude) OVER series AS last_longitude,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 3600e6 AS hours
    FROM judged
    WHERE fault IS NULL
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
steps AS (
    SELECT
        *,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(latitude - last_latitude) / 2), 2)
            + cos(radians(last_latitude)) * cos(radians(latitude))
                * pow(sin(radians(longitude - last_longitude) / 2), 2)
        ))) AS km
    FROM pairs
    WHERE latitude + longitude + last_latitude + last_longitude IS NOT NULL
)
SELECT vehicle_id, event_time, 'jump' AS fault, km AS distance_km FROM steps WHERE km / hours > 250
UNION ALL
SELECT vehicle_id, event_time, 'frozen', NULL FROM steps
WHERE is_vehicle_moving AND latitude = last_latitude AND longitude = last_longitude
UNION ALL
SELECT vehicle_id, event_time, fault, NULL FROM judged WHERE fault IS NOT NULL
