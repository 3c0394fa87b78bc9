SELECT event_id, occurred_at, payload, ingested_at, false AS inserted FROM raw_events
UNION ALL
SELECT event_id, occurred_at, payload, ingested_at, inserted
FROM landed_events
WHERE run_kind = 'resumed' AND inserted
