WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
),
parsed AS (
    SELECT
        *,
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
),
checked AS (
    SELECT *, nullif(concat_ws(
        ',',
        CASE WHEN event_time IS NULL AND json_type(doc, '$.event_time') <> 'NULL' THEN 'event_time' END,
        CASE WHEN speed_kmph IS NULL AND json_type(doc, '$.speed_kmph') <> 'NULL' THEN 'speed_kmph' END,
        CASE WHEN engine_temp_c IS NULL AND json_type(doc, '$.engine_temp_c') <> 'NULL' THEN 'engine_temp_c' END,
        CASE WHEN fuel_level_pct IS NULL AND json_type(doc, '$.fuel_level_pct') <> 'NULL' THEN 'fuel_level_pct' END,
        CASE WHEN latitude IS NULL AND json_type(doc, '$.latitude') <> 'NULL' THEN 'latitude' END,
        CASE WHEN longitude IS NULL AND json_type(doc, '$.longitude') <> 'NULL' THEN 'longitude' END
    ), '') AS bad_fields
    FROM parsed
)
SELECT
    hub_partition,
    sequence_number,
    CASE
        WHEN body IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        ELSE 'bad_field'
    END AS reason,
    bad_fields,
    coalesce(octet_length(body), 0) AS body_bytes
FROM checked
WHERE doc IS NULL OR bad_fields IS NOT NULL
