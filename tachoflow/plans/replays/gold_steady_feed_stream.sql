WITH readings AS (
    SELECT
        vehicle_id,
        event_time,
        date_trunc('hour', ingestion_time) AS delivery_start,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM silver_readings
),
deliveries AS (
    SELECT
        delivery_start,
        count(*) AS read_rows,
        max(max(event_time)) OVER earlier - INTERVAL 10 MINUTE AS watermark_before,
        max(max(event_time)) OVER (ORDER BY delivery_start) - INTERVAL 10 MINUTE AS watermark_after
    FROM readings
    GROUP BY delivery_start
    WINDOW earlier AS (ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
gains AS (
    SELECT
        delivery_start,
        vehicle_id,
        window_start,
        sum(count(*)) OVER (PARTITION BY vehicle_id, window_start ORDER BY delivery_start) AS readings_so_far
    FROM readings JOIN deliveries USING (delivery_start)
    WHERE coalesce(window_start + INTERVAL 5 MINUTE > watermark_before, true)
    GROUP BY delivery_start, vehicle_id, window_start
),
gold AS (
    SELECT window_start, min(delivery_start) AS first_delivery FROM gains GROUP BY vehicle_id, window_start
),
merges AS (
    SELECT
        delivery_start,
        count(*) AS windows,
        sum(readings_so_far) AS readings,
        list(DISTINCT date_trunc('hour', window_start)) AS hours
    FROM gains
    GROUP BY delivery_start
)
SELECT
    delivery_start,
    read_rows,
    coalesce(windows, 0) AS merged_windows,
    coalesce(merges.readings, 0)::BIGINT AS merged_readings,
    count(*) FILTER (window_start + INTERVAL 5 MINUTE > watermark_after) AS open_windows,
    count(*) FILTER (list_contains(hours, date_trunc('hour', window_start))) AS written_rows
FROM deliveries LEFT JOIN merges USING (delivery_start) LEFT JOIN gold ON first_delivery <= delivery_start
GROUP BY ALL
