SELECT pipeline_name, page_no, pos, event_id,
    CASE
        WHEN processed_at IS NOT NULL AND saved_cursor IS NOT NULL THEN 'duplicate'
        WHEN row_number() OVER same_id = 1 THEN 'landed'
        WHEN row_number() OVER same_id = 2 AND lag(page_no) OVER same_id = page_no
            THEN 'quarantined'
        ELSE 'duplicate'
    END AS outcome
FROM ingest_route_records
LEFT JOIN processed_event_ids USING (pipeline_name, event_id)
LEFT JOIN feed_checkpoints USING (pipeline_name)
WINDOW same_id AS (PARTITION BY pipeline_name, event_id ORDER BY page_no, pos)
