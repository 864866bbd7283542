WITH pairs AS (
    SELECT
        *,
        lag(latitude) OVER series AS last_latitude,
        lag(longitude) OVER series AS last_longitude,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 3600e6 AS hours
    FROM silver_readings
    WHERE is_geo_valid AND (latitude <> 0 OR longitude <> 0) AND latitude + longitude IS NOT NULL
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
    WHERE hours IS NOT NULL
)
SELECT
    vehicle_id,
    event_time::DATE AS event_day,
    count(*) AS step_count,
    count(*) FILTER (km / hours > 250 AND km > 1) AS impossible_steps,
    impossible_steps / step_count AS impossible_share
FROM steps
GROUP BY vehicle_id, event_day
HAVING step_count >= 20 AND impossible_share > 0.1
