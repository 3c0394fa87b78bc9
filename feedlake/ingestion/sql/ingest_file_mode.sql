SELECT pipeline_name, true AS checkpoint_ok, pages_read, records_ingested, duplicates_skipped,
    records_quarantined, final_cursor, count(event_id) AS ids_saved
FROM run_summaries
LEFT JOIN (
    SELECT pipeline_name, event_id FROM routed_records WHERE run_kind = 'file'
    UNION
    SELECT pipeline_name, unnest(ids) FROM checkpoint_documents
) USING (pipeline_name)
WHERE run_kind = 'file'
GROUP BY ALL
UNION ALL BY NAME
SELECT pipeline_name, false AS checkpoint_ok FROM checkpoint_documents WHERE NOT file_ok
