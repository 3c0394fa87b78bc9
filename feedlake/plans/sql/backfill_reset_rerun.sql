SELECT pipeline_name,
    (SELECT count(*) FROM processed_event_ids l WHERE l.pipeline_name = s.pipeline_name)
        AS ledger_rows_deleted,
    pages_read, records_ingested, duplicates_skipped, records_quarantined, final_cursor,
    (
        SELECT count(*) FROM landed_events e
        WHERE e.pipeline_name = s.pipeline_name AND e.run_kind = 'reset' AND inserted
    ) AS rows_inserted
FROM run_summaries s
WHERE run_kind = 'reset'
