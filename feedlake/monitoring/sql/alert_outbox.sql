SELECT pipeline_name, event_type, run_id AS alert_ref, message, body FROM ingestion_alerts
UNION ALL
SELECT pipeline_name, event_type, alert_ref, message,
    to_json(struct_pack(
        event_type, pipeline_name, message, summary := NULL, dag_id, task_id, run_id
    ))::VARCHAR
FROM (
    SELECT pipeline_name, 'airflow_task_failure' AS event_type,
        run_date || '/' || task_id AS alert_ref, message,
        pipeline_name AS dag_id, task_id, run_date::VARCHAR AS run_id
    FROM task_failure_alerts
    UNION ALL
    SELECT pipeline_name, 'outage', run_id,
        'Ingestion returns zero records for 3 consecutive runs', NULL, NULL, NULL
    FROM counted_runs WHERE empty_so_far = 3
    UNION ALL
    SELECT pipeline_name, 'stale_checkpoint', '2026-07-15',
        'No checkpoint update within 24 hours', NULL, NULL, NULL
    FROM checkpoint_staleness WHERE stale
)
