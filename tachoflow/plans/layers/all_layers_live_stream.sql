WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
),
parsed AS (
    SELECT
        enqueued_time,
        doc ->> '$.vehicle_id' AS vehicle_id,
        CASE
            WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((doc ->> '$.event_time')::BIGINT))
            WHEN regexp_matches(doc ->> '$.event_time', '^\d{4}-\d\d-\d\d')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
        END AS event_time,
        CASE WHEN json_type(doc, '$.speed_kmph') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.speed_kmph' AS INTEGER) END AS speed_kmph,
        CASE WHEN json_type(doc, '$.engine_temp_c') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.engine_temp_c' AS INTEGER) END AS engine_temp_c
    FROM objects
),
valid AS (
    SELECT * FROM parsed
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
        AND speed_kmph > 0 AND speed_kmph <= 250 AND engine_temp_c BETWEEN 60 AND 120
),
watermarks AS (
    SELECT
        time_bucket(INTERVAL 12 HOUR, enqueued_time) AS delivery_start,
        date_trunc('millisecond', max(max(event_time)) OVER earlier) - INTERVAL 10 MINUTE AS watermark
    FROM valid
    GROUP BY delivery_start
    WINDOW earlier AS (ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
timely AS (
    SELECT * FROM valid JOIN watermarks ON delivery_start = time_bucket(INTERVAL 12 HOUR, enqueued_time)
    WHERE watermark IS NULL OR event_time > watermark
),
kept AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_time ORDER BY enqueued_time, speed_kmph, engine_temp_c
    ) = 1
)
SELECT
    vehicle_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(speed_kmph) AS avg_speed,
    max(engine_temp_c)::DOUBLE AS max_engine_temp,
    count(*) AS event_count,
    5 AS window_minutes
FROM kept
GROUP BY vehicle_id, window_start
