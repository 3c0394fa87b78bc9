SELECT event_id, count(*) AS attempts, count(DISTINCT pipeline_name) AS feed_count,
    count(DISTINCT failed_rule) AS rule_count,
    min(quarantined_at) AS first_at, max(quarantined_at) AS last_at,
    first(failed_rule ORDER BY quarantined_at DESC, pipeline_name, run_id) AS last_rule
FROM quarantine_events
GROUP BY event_id
HAVING attempts > 1
