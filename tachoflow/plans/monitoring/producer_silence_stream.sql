WITH signs AS (
    SELECT DISTINCT producer_id, ingestion_time AS silent_from FROM bronze_readings WHERE producer_id IS NOT NULL
),
pauses AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY producer_id ORDER BY silent_from) AS resumed_at FROM signs
),
measured AS (
    SELECT
        *,
        epoch_us(coalesce(resumed_at, (SELECT max(ingestion_time) FROM bronze_readings)))
            - epoch_us(silent_from) AS quiet_us
    FROM pauses
)
SELECT producer_id, silent_from, resumed_at, quiet_us // 1000000 AS silent_sec FROM measured WHERE quiet_us > 600000000
