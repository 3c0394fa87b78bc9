SELECT pipeline_name, page_no, pos, event_id, outcome, failed_rule, failure_message
FROM routed_records
WHERE run_kind = 'resumed'
