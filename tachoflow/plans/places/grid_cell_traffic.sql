WITH located AS (
    SELECT
        *,
        floor(latitude * 100)::INTEGER AS lat_cell,
        floor(longitude * 100)::INTEGER AS lon_cell,
        avg(speed_kmph) OVER (PARTITION BY floor(latitude * 100)::INTEGER, floor(longitude * 100)::INTEGER) AS cell_mean
    FROM silver_readings
    WHERE is_geo_valid
)
SELECT
    lat_cell,
    lon_cell,
    hour(event_time)::INTEGER AS hour_of_day,
    count(*) AS reading_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    median(speed_kmph) AS median_speed,
    avg((NOT is_vehicle_moving)::INTEGER) AS crawl_share,
    avg(speed_kmph) / max(cell_mean) AS speed_ratio
FROM located
GROUP BY lat_cell, lon_cell, hour_of_day
