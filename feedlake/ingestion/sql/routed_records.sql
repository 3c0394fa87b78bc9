-- The outcome of every record that each kind of run reads.
WITH records AS (
    SELECT pipeline_name, page_no, pos, coalesce(event_id, '') AS event_id, event_time, payload,
        failed_rule, failure_message
    FROM judged_inputs WHERE origin = 'feed'
), on_pages AS (
    SELECT run_kind, records.* FROM records JOIN pages_to_read USING (pipeline_name, page_no)
), known AS (
    SELECT 'resumed' AS run_kind, pipeline_name, event_id, true AS is_known
    FROM processed_event_ids SEMI JOIN feed_checkpoints USING (pipeline_name)
    UNION ALL
    SELECT 'file', pipeline_name, unnest(ids), true FROM checkpoint_documents
), deliveries AS (
    SELECT *, row_number() OVER same_id AS delivery,
        first(page_no) OVER same_id = page_no AND first(failed_rule) OVER same_id IS NULL
            AS first_landed_here
    FROM (
        FROM on_pages
        UNION ALL
        SELECT 'all pages', * FROM records
        UNION ALL
        SELECT * REPLACE ('window' AS run_kind) FROM on_pages
        WHERE run_kind = 'reset' AND event_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            AND event_time < TIMESTAMPTZ '2026-07-08 00:00:00+00'
    )
    WINDOW same_id AS (PARTITION BY run_kind, pipeline_name, event_id ORDER BY page_no, pos)
)
SELECT run_kind, pipeline_name, page_no, pos, event_id, event_time, payload,
    CASE
        WHEN is_known THEN 'duplicate'
        WHEN delivery = 1 AND d.failed_rule IS NULL THEN 'landed'
        WHEN delivery = 1 OR delivery = 2 AND first_landed_here THEN 'quarantined'
        ELSE 'duplicate'
    END AS outcome,
    CASE WHEN outcome = 'quarantined' THEN if(delivery = 1, d.failed_rule, 'uniqueness') END
        AS failed_rule,
    CASE WHEN outcome = 'quarantined'
        THEN if(delivery = 1, d.failure_message, 'duplicate event_id in page: ' || event_id)
    END AS failure_message
FROM deliveries d LEFT JOIN known USING (run_kind, pipeline_name, event_id)
