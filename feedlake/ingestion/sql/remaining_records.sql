-- The pending records whose id is known neither from the ledger nor from an earlier page.
SELECT j.* REPLACE (r.event_id AS event_id),
    count(*) OVER (PARTITION BY pipeline_name, page_no, r.event_id) AS copies
FROM ingest_route_records r
ANTI JOIN (FROM processed_event_ids SEMI JOIN feed_checkpoints USING (pipeline_name))
    USING (pipeline_name, event_id)
JOIN judged_inputs j USING (pipeline_name, page_no, pos)
QUALIFY page_no = min(page_no) OVER (PARTITION BY pipeline_name, r.event_id)
