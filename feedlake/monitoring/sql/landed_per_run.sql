SELECT r.run_id, r.pipeline_name, count(l.event_id) AS ledger_ids, count(b.event_id) AS bronze_rows,
    coalesce(any_value(refused), 0) AS quarantine_rows,
    any_value(records_ingested) - bronze_rows AS ingested_gap,
    any_value(records_quarantined) - quarantine_rows AS quarantined_gap
FROM finished_runs r
LEFT JOIN (SELECT pipeline_name, run_id, count(*) AS refused FROM quarantine_events GROUP BY ALL)
    USING (pipeline_name, run_id)
LEFT JOIN processed_event_ids l
    ON l.pipeline_name = r.pipeline_name AND processed_at BETWEEN started_at AND finished_at
LEFT JOIN raw_events b ON b.event_id = l.event_id AND ingested_at BETWEEN started_at AND finished_at
GROUP BY r.run_id, r.pipeline_name
