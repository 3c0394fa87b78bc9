SELECT 'lost' AS finding, pipeline_name, event_id, processed_at AS seen_at
FROM processed_event_ids
ANTI JOIN raw_events USING (event_id)
ANTI JOIN quarantine_events USING (pipeline_name, event_id)
UNION ALL
SELECT 'unmarked_bronze', '', event_id, ingested_at
FROM raw_events ANTI JOIN processed_event_ids USING (event_id)
UNION ALL
SELECT 'unmarked_quarantine', pipeline_name, event_id, min(quarantined_at)
FROM quarantine_events ANTI JOIN processed_event_ids USING (pipeline_name, event_id)
GROUP BY ALL
