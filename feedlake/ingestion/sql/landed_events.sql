-- One bronze row for each id that a kind of run lands, from the first feed that lands it.
SELECT run_kind, pipeline_name, event_id, event_time AS occurred_at, payload,
    TIMESTAMPTZ '2026-07-15 12:00:00+00' AS ingested_at,
    event_id NOT IN (SELECT event_id FROM raw_events) AS inserted
FROM routed_records
WHERE outcome = 'landed'
QUALIFY pipeline_name = min(pipeline_name) OVER (PARTITION BY run_kind, event_id)
