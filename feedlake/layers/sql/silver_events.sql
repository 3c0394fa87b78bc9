SELECT event_id, occurred_at, event_value, ingested_at
FROM raw_events
JOIN payload_values USING (payload)
ANTI JOIN quarantine_events USING (event_id)
