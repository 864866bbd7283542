SELECT
    hub_partition,
    sequence_number AS after_sequence,
    lead(sequence_number) OVER in_order AS before_sequence,
    before_sequence - after_sequence - 1 AS lost_messages,
    enqueued_time AS after_time,
    lead(enqueued_time) OVER in_order AS before_time
FROM hub_envelopes
WINDOW in_order AS (PARTITION BY hub_partition ORDER BY sequence_number)
QUALIFY lost_messages > 0
