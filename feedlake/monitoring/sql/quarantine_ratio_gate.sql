SELECT run_id, pipeline_name,
    records_quarantined / nullif(records_ingested + records_quarantined, 0) AS quarantine_ratio,
    CASE WHEN quarantine_ratio >= 1 THEN 'fail' WHEN records_quarantined > 0
        THEN 'warn' ELSE 'pass' END
        AS gate
FROM finished_runs
