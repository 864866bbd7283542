WITH usable AS (
    SELECT
        *,
        CASE WHEN is_geo_valid AND abs(latitude) + abs(longitude) > 0 THEN struct_pack(latitude, longitude) END
            AS position,
        CASE WHEN fuel_level_pct BETWEEN 0 AND 100 THEN fuel_level_pct END AS level
    FROM silver_readings
),
pairs AS (
    SELECT
        *,
        lag(event_time) OVER series AS parked_from,
        last(position IGNORE NULLS) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS place,
        lag(level) OVER series AS level_before
    FROM usable
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT
    vehicle_id,
    parked_from,
    event_time AS parked_until,
    (epoch_us(event_time) - epoch_us(parked_from)) / 1e6 AS parked_sec,
    place.latitude AS latitude,
    place.longitude AS longitude,
    round(level - level_before, 2) AS fuel_change_pct
FROM pairs
WHERE event_time > parked_from + INTERVAL 10 MINUTE
