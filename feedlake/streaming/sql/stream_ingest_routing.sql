SELECT pipeline_name, page_no, pos, event_id, outcome, failed_rule
FROM routed_records
WHERE run_kind = 'all pages' AND outcome <> 'duplicate'
