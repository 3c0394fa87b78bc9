SELECT pipeline_name, event_id, run_id, occurred_at,
    if(json_valid(payload), payload, to_json(payload)::VARCHAR) AS payload,
    failed_rule, failure_message
FROM quarantine_events
