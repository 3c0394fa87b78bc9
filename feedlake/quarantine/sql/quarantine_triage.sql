SELECT pipeline_name,
    row_number() OVER (PARTITION BY pipeline_name ORDER BY quarantined_at DESC, run_id, event_id)
        AS triage_order,
    event_id, run_id, failed_rule, failure_message, quarantined_at
FROM quarantine_events
