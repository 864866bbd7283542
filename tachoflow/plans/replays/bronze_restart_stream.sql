WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
),
span AS (
    SELECT epoch_us(min(enqueued_time)) + epoch_us(max(enqueued_time)) AS both_ends FROM hub_envelopes
)
SELECT
    hub_partition,
    sequence_number,
    CASE WHEN 2 * epoch_us(enqueued_time) < (SELECT both_ends FROM span) THEN 1 ELSE 2 END AS run_number,
    doc ->> '$.vehicle_id' AS vehicle_id,
    CASE
        WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
            THEN try(to_timestamp((doc ->> '$.event_time')::BIGINT))
        WHEN regexp_matches(doc ->> '$.event_time', '^\d{4}-\d\d-\d\d')
            THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
    END AS event_time
FROM objects
