-- ingestion_time is the time of processing, which no query can state, so it is left out.
WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
)
SELECT
    doc ->> '$.vehicle_id' AS vehicle_id,
    doc ->> '$.producer_id' AS producer_id,
    CASE
        WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
            THEN try(to_timestamp((doc ->> '$.event_time')::BIGINT))
        WHEN regexp_matches(doc ->> '$.event_time', '^\d{4}-\d\d-\d\d')
            THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
    END AS event_time,
    CASE WHEN json_type(doc, '$.speed_kmph') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.speed_kmph' AS INTEGER) END AS speed_kmph,
    CASE WHEN json_type(doc, '$.engine_temp_c') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.engine_temp_c' AS INTEGER) END AS engine_temp_c,
    CASE WHEN json_type(doc, '$.fuel_level_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.fuel_level_pct')::DOUBLE END AS fuel_level_pct,
    CASE WHEN json_type(doc, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.latitude')::DOUBLE END AS latitude,
    CASE WHEN json_type(doc, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.longitude')::DOUBLE END AS longitude
FROM objects
