WITH valid AS (
    SELECT * FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
leaders AS (
    SELECT ingestion_time, event_time AS newest, producer_id
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY ingestion_time ORDER BY event_time DESC, producer_id DESC NULLS LAST) = 1
),
fronts AS (
    SELECT
        ingestion_time,
        max({'time': newest, 'is_named': producer_id IS NOT NULL, 'gateway': producer_id}) OVER earlier AS front,
        max(least(newest, ingestion_time)) OVER earlier AS fair_front
    FROM leaders
    WINDOW earlier AS (ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    front.gateway AS producer_id,
    count(*) AS exposed_rows,
    count(*) FILTER (
        event_time <= front.time - INTERVAL 10 MINUTE AND event_time > fair_front - INTERVAL 10 MINUTE
    ) AS late_rows,
    max(epoch_us(front.time) - epoch_us(fair_front)) / 1e6 AS max_lead_sec
FROM valid JOIN fronts USING (ingestion_time)
WHERE front.time > fair_front
GROUP BY front.gateway
