WITH messages AS (
    SELECT
        hub_partition,
        date_trunc('hour', enqueued_time) AS hour_start,
        coalesce(octet_length(body), 0) AS bytes,
        count(*) OVER (PARTITION BY hub_partition, date_trunc('minute', enqueued_time)) AS in_minute,
        count(*) OVER (PARTITION BY date_trunc('hour', enqueued_time)) AS in_hour
    FROM hub_envelopes
)
SELECT
    hub_partition,
    hour_start,
    count(*) AS message_count,
    sum(bytes)::BIGINT AS total_bytes,
    max(bytes) AS largest_bytes,
    max(in_minute) AS peak_per_minute,
    count(*) / max(in_hour) AS hour_share
FROM messages
GROUP BY hub_partition, hour_start
