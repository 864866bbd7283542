WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, ingestion_time) AS delivery_start FROM bronze_readings
),
valid AS (
    SELECT * FROM delivered
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
watermarks AS (
    SELECT
        delivery_start,
        (
            SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE
            FROM valid WHERE valid.delivery_start < deliveries.delivery_start
        ) AS watermark
    FROM (SELECT DISTINCT delivery_start FROM delivered) AS deliveries
),
judged AS (
    SELECT *, coalesce(event_time <= watermark, false) AS is_late FROM valid JOIN watermarks USING (delivery_start)
),
ranked AS (
    SELECT
        delivery_start,
        is_late,
        row_number() OVER (PARTITION BY vehicle_id, event_time, is_late ORDER BY delivery_start) AS copy
    FROM judged
)
SELECT
    delivery_start,
    watermark,
    count(copy) AS valid_rows,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (NOT is_late AND copy > 1) AS repeated_rows,
    count(*) FILTER (NOT is_late AND copy = 1) AS written_rows
FROM watermarks LEFT JOIN ranked USING (delivery_start)
GROUP BY delivery_start, watermark
