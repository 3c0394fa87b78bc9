-- Gold after a resumed run, after a backfill of a window, and after a rebuild from nothing.
WITH bronze AS (
    SELECT run_kind, event_id, occurred_at, payload FROM landed_events
    WHERE inserted OR run_kind = 'reset'
    UNION ALL
    SELECT unnest(['resumed', 'window']), event_id, occurred_at, payload FROM raw_events
), hidden AS (
    SELECT run_kind, event_id FROM routed_records WHERE outcome = 'quarantined'
    UNION ALL
    SELECT unnest(['resumed', 'window']), event_id FROM quarantine_events
)
SELECT run_kind, make_timestamp(epoch_us(occurred_at))::DATE AS event_date,
    count(*) AS event_count, sum(event_value) AS total_value,
    sum(event_value)::VARCHAR::DOUBLE / count(event_value) AS avg_value,
    count(event_value) AS value_count
FROM bronze
JOIN payload_values USING (payload)
ANTI JOIN hidden USING (run_kind, event_id)
GROUP BY run_kind, event_date
