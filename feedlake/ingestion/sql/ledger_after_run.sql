SELECT pipeline_name, event_id, processed_at, false AS added FROM processed_event_ids
UNION ALL
SELECT DISTINCT pipeline_name, event_id, TIMESTAMPTZ '2026-07-15 12:00:00+00', true
FROM ingest_route_records ANTI JOIN processed_event_ids USING (pipeline_name, event_id)
WHERE outcome <> 'duplicate'
