WITH windows AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        floor(epoch(max(ingestion_time)))::BIGINT - epoch(window_start)::BIGINT - 300 AS settled_sec
    FROM silver_readings
    GROUP BY vehicle_id, window_start
),
days AS (
    SELECT window_start::DATE AS event_day, list(settled_sec ORDER BY settled_sec) AS rising, count(*) AS window_count
    FROM windows
    GROUP BY event_day
)
SELECT
    event_day,
    window_count,
    rising[(50 * window_count + 99) // 100] AS p50_sec,
    rising[(95 * window_count + 99) // 100] AS p95_sec,
    rising[(99 * window_count + 99) // 100] AS p99_sec,
    rising[-1] AS max_sec,
    len([settled_sec FOR settled_sec IN rising IF settled_sec > 600]) AS late_windows
FROM days
