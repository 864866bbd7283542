WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM hub_envelopes
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
),
fields AS (
    SELECT enqueued_time, field.key AS field_name, field.type AS json_kind
    FROM objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY hub_partition, sequence_number, field.key ORDER BY field.id DESC) = 1
)
SELECT
    field_name,
    CASE
        WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_kind)
    END AS value_kind,
    field_name IN (
        'vehicle_id', 'producer_id', 'event_time',
        'speed_kmph', 'engine_temp_c', 'fuel_level_pct', 'latitude', 'longitude'
    ) AS is_declared,
    count(*) AS message_count,
    min(enqueued_time) AS first_seen,
    max(enqueued_time) AS last_seen
FROM fields
GROUP BY ALL
