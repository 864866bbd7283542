WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
),
parsed AS (
    SELECT
        enqueued_time,
        doc ->> '$.producer_id' AS producer_id,
        doc ->> '$.vehicle_id' AS vehicle_id,
        CASE
            WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((doc ->> '$.event_time')::BIGINT))
            WHEN regexp_matches(doc ->> '$.event_time', '^\d{4}-\d\d-\d\d')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
        END AS event_time
    FROM objects
),
readings AS (
    SELECT producer_id, count(*) AS sends, (epoch_us(max(enqueued_time)) - epoch_us(min(enqueued_time))) / 1e6 AS span
    FROM parsed
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY producer_id, vehicle_id, event_time
)
SELECT
    producer_id,
    count(*) AS reading_count,
    count(*) FILTER (sends > 1) AS resent_readings,
    sum(sends - 1)::BIGINT AS extra_messages,
    max(sends) AS most_sends,
    max(span) AS longest_retry_sec
FROM readings
GROUP BY producer_id
