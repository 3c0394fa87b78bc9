SELECT pipeline_name, page_no, pos, event_id, first(page_no) OVER same_id AS first_page_no,
    event_time IS DISTINCT FROM first(event_time) OVER same_id AS time_changed,
    payload IS DISTINCT FROM first(payload) OVER same_id AS payload_changed,
    failed_rule IS NULL AND first(failed_rule) OVER same_id IS NOT NULL AS is_repair
FROM judged_inputs
WHERE origin = 'feed' AND schema_fault IS DISTINCT FROM 'event_id must be non-empty'
WINDOW same_id AS (PARTITION BY pipeline_name, event_id ORDER BY page_no, pos)
QUALIFY time_changed OR payload_changed
