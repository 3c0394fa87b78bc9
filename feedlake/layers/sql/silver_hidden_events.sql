SELECT event_id, count(*) AS quarantine_rows, count(DISTINCT pipeline_name) AS feed_count,
    string_agg(DISTINCT failed_rule, ',' ORDER BY failed_rule) AS failed_rules,
    bool_and(ingested_at > quarantined_at) AS landed_later
FROM raw_events JOIN quarantine_events USING (event_id)
GROUP BY event_id
