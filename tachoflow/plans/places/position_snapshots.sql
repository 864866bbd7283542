WITH pairs AS (
    SELECT
        vehicle_id,
        latitude,
        longitude,
        epoch_us(event_time) AS own_time,
        lead(epoch_us(event_time)) OVER series AS next_time,
        lead(latitude) OVER series AS next_latitude,
        lead(longitude) OVER series - longitude AS eastward
    FROM silver_readings
    WHERE is_geo_valid AND latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
minutes AS (
    SELECT *, 60000000 * unnest(range(own_time // 60000000 - 1, next_time // 60000000 + 1)) AS minute
    FROM pairs
    WHERE next_time - own_time <= 600e6 AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(next_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(next_latitude)) * pow(sin(radians(eastward) / 2), 2)
    ))) / ((next_time - own_time) / 3600e6) <= 250
),
between_readings AS (
    SELECT
        *,
        (minute - own_time) / (next_time - own_time) AS share,
        longitude + share * (eastward - 360 * round(eastward / 360)) AS unwrapped
    FROM minutes
    WHERE own_time < minute AND minute < next_time
)
SELECT vehicle_id, make_timestamptz(own_time) AS snapshot_time, latitude, longitude, false AS is_interpolated
FROM pairs
WHERE own_time % 60000000 = 0
UNION ALL
SELECT
    vehicle_id,
    make_timestamptz(minute),
    latitude + share * (next_latitude - latitude),
    CASE WHEN unwrapped > 180 THEN unwrapped - 360 WHEN unwrapped < -180 THEN unwrapped + 360 ELSE unwrapped END,
    true
FROM between_readings
