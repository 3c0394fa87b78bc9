SELECT pipeline_name, count(payload) AS landed_events,
    count(*) FILTER (occurred_at > TIMESTAMPTZ '2026-07-15 12:00:00+00') AS future_events,
    max(occurred_at) FILTER (occurred_at <= TIMESTAMPTZ '2026-07-15 12:00:00+00')
        AS newest_event_at,
    max(ingested_at) AS newest_load_at,
    coalesce(newest_event_at < TIMESTAMPTZ '2026-07-08 12:00:00+00', true) AS stale
FROM processed_event_ids
LEFT JOIN raw_events USING (event_id)
FULL JOIN feed_checkpoints USING (pipeline_name)
GROUP BY pipeline_name
