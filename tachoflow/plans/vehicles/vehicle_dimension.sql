WITH service AS (
    SELECT
        vehicle_id,
        min(event_time) AS first_seen,
        max(event_time) AS last_seen,
        count(DISTINCT event_time::DATE) AS active_days,
        count(*) AS reading_count
    FROM silver_readings
    GROUP BY vehicle_id
),
gateways AS (
    SELECT vehicle_id, producer_id AS main_producer_id
    FROM silver_readings
    WHERE producer_id IS NOT NULL
    GROUP BY vehicle_id, producer_id
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC, producer_id) = 1
),
homes AS (
    SELECT vehicle_id, floor(latitude * 100)::INTEGER AS home_lat_cell, floor(longitude * 100)::INTEGER AS home_lon_cell
    FROM silver_readings
    WHERE is_geo_valid AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY vehicle_id, home_lat_cell, home_lon_cell
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC, home_lat_cell, home_lon_cell) = 1
)
SELECT * FROM service LEFT JOIN gateways USING (vehicle_id) LEFT JOIN homes USING (vehicle_id)
