SELECT store_name, make_timestamp(epoch_us(moment))::DATE AS row_date, count(*) AS row_count,
    min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT 'raw_events' AS store_name, occurred_at AS moment FROM raw_events
    UNION ALL SELECT 'quarantine_events', quarantined_at FROM quarantine_events
    UNION ALL SELECT 'feed_checkpoints', updated_at FROM feed_checkpoints
    UNION ALL SELECT 'processed_event_ids', processed_at FROM processed_event_ids
)
GROUP BY ALL
