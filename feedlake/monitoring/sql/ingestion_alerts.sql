SELECT run_id, event_type, pipeline_name, message,
    to_json(struct_pack(
        event_type, pipeline_name, message,
        summary := struct_pack(
            pages_read, records_ingested, duplicates_skipped, records_quarantined, final_cursor
        ),
        dag_id := NULL, task_id := NULL, run_id := NULL
    ))::VARCHAR AS body
FROM (
    SELECT *, 'zero_record_ingestion' AS event_type,
        'Ingestion completed with zero new records' AS message
    FROM finished_runs WHERE records_ingested = 0
    UNION ALL
    SELECT *, 'ingestion_quarantine',
        printf('Ingestion quarantined %d record(s) after validation failures', records_quarantined)
    FROM finished_runs WHERE records_quarantined > 0
)
