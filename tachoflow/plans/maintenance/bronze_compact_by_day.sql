-- file_count depends on the size of the files, so it is left out.
SELECT
    event_time::DATE AS event_day,
    count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    sum(speed_kmph)::BIGINT AS speed_sum,
    max(ingestion_time) AS last_ingestion_time
FROM bronze_readings
GROUP BY event_day
