WITH lines AS (
    SELECT
        *,
        regr_intercept(engine_temp_c, speed_kmph) OVER (PARTITION BY vehicle_id) AS own_intercept,
        regr_slope(engine_temp_c, speed_kmph) OVER (PARTITION BY vehicle_id) AS own_slope,
        regr_intercept(engine_temp_c, speed_kmph) OVER () AS fleet_intercept,
        regr_slope(engine_temp_c, speed_kmph) OVER () AS fleet_slope
    FROM silver_readings
)
SELECT
    vehicle_id,
    count(*) AS reading_count,
    max(own_intercept) AS intercept,
    max(own_slope) AS slope,
    sqrt(avg(pow(engine_temp_c - own_intercept - own_slope * speed_kmph, 2))) AS rmse,
    avg(engine_temp_c - fleet_intercept - fleet_slope * speed_kmph) AS excess_temp
FROM lines
GROUP BY vehicle_id
HAVING count(*) >= 20 AND count(DISTINCT speed_kmph) >= 2
