WITH updates AS (
    SELECT batch_id, vehicle_id, window_start, window_end, avg_speed, count(*) AS copies FROM speed_updates GROUP BY ALL
),
compared AS (
    SELECT
        batch_id,
        copies,
        updates.avg_speed AS new_value,
        coalesce(
            lag(updates.avg_speed) OVER (PARTITION BY vehicle_id, window_start, window_end ORDER BY batch_id),
            old.avg_speed
        ) AS prior_value
    FROM updates LEFT JOIN stored_speed_5min AS old USING (vehicle_id, window_start, window_end)
),
batches AS (
    SELECT
        batch_id,
        count(*) FILTER (prior_value IS NULL) AS inserted_rows,
        count(*) FILTER (prior_value <> new_value) AS changed_rows,
        count(*) FILTER (prior_value = new_value) AS unchanged_rows,
        (sum(copies) - count(*))::BIGINT AS repeated_rows
    FROM compared
    GROUP BY batch_id
)
SELECT *, ((SELECT count(*) FROM stored_speed_5min) + sum(inserted_rows) OVER (ORDER BY batch_id))::BIGINT AS table_rows
FROM batches
