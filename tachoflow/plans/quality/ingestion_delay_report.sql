WITH groups AS (
    SELECT
        producer_id,
        ingestion_time::DATE AS load_day,
        count(*) AS n,
        list_sort(list(ingestion_delay_sec)) AS delays,
        count(*) FILTER (ingestion_delay_sec > 600) AS late_count,
        count(*) FILTER (ingestion_delay_sec < 0) AS ahead_count
    FROM silver_readings
    GROUP BY producer_id, load_day
)
SELECT
    producer_id,
    load_day,
    n AS reading_count,
    delays[1] AS min_sec,
    delays[ceil(50 * n / 100)::BIGINT] AS p50_sec,
    delays[ceil(95 * n / 100)::BIGINT] AS p95_sec,
    delays[ceil(99 * n / 100)::BIGINT] AS p99_sec,
    delays[n] AS max_sec,
    late_count,
    ahead_count
FROM groups
