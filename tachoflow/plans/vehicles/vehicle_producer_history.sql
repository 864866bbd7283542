WITH marked AS (
    SELECT *, producer_id IS DISTINCT FROM lag(producer_id) OVER series AS changes
    FROM silver_readings
    WHERE producer_id IS NOT NULL
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS version_number FROM marked
)
SELECT
    vehicle_id,
    version_number,
    producer_id,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY vehicle_id ORDER BY version_number) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS reading_count
FROM numbered
GROUP BY vehicle_id, version_number, producer_id
