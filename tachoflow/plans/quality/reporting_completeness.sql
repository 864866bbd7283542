WITH readings AS (
    SELECT DISTINCT vehicle_id, epoch_us(event_time) AS instant
    FROM bronze_readings
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
),
steps AS (
    SELECT vehicle_id, round((instant - lag(instant) OVER series) / 1e6)::BIGINT AS step
    FROM readings
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY instant)
    QUALIFY step <= 600
),
rhythms AS (
    SELECT *, quantile_disc(step, 0.5) OVER (PARTITION BY vehicle_id) AS usual_interval_sec FROM steps
)
SELECT
    vehicle_id,
    usual_interval_sec,
    count(*) AS step_count,
    usual_interval_sec > 0
        AND 2 * count(*) FILTER (10 * abs(step - usual_interval_sec) <= usual_interval_sec) > count(*) AS is_steady,
    CASE WHEN is_steady THEN sum(greatest(round(step / nullif(usual_interval_sec, 0)) - 1, 0))::BIGINT END
        AS missed_readings,
    step_count / (step_count + missed_readings) AS received_share
FROM rhythms
GROUP BY vehicle_id, usual_interval_sec
