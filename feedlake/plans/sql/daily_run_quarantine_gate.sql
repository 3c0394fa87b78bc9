SELECT pipeline_name, records_ingested, records_quarantined,
    records_quarantined / nullif(records_ingested + records_quarantined, 0) AS quarantine_ratio,
    CASE WHEN quarantine_ratio >= 1 THEN 'fail' WHEN records_quarantined > 0 THEN 'warn'
        ELSE 'pass' END AS gate,
    CASE WHEN gate = 'fail' THEN 'ingest' WHEN failed_tests > 0 THEN 'transform'
        WHEN failed_rules > 0 THEN 'contracts' END AS failed_task
FROM (
    SELECT *, (SELECT count(*) FROM daily_run_end_to_end WHERE NOT tests_passed) AS failed_tests,
        (SELECT count(*) FROM dataset_contract_checks WHERE check_status = 'failed') AS failed_rules
    FROM ingest_incremental
)
