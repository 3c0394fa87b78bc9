SELECT pipeline_name, coalesce(pending_pages, 0) AS pending_pages,
    coalesce(pending_records, 0)::BIGINT AS pending_records, oldest_pending_at, last_finished_at,
    coalesce(crashed_runs, 0) AS crashed_runs,
    coalesce(quarantine_rows, 0)::BIGINT AS quarantine_rows, top_rule
FROM (SELECT pipeline_name FROM feed_pages UNION SELECT pipeline_name FROM feed_checkpoints)
LEFT JOIN (
    SELECT pipeline_name, count(*) AS pending_pages, sum(record_count) AS pending_records,
        min(published_at) AS oldest_pending_at
    FROM pages_to_read WHERE run_kind = 'resumed' GROUP BY ALL
) USING (pipeline_name)
FULL JOIN (
    SELECT pipeline_name, max(finished_at) AS last_finished_at,
        count(DISTINCT run_id) FILTER (finished_at IS NULL) AS crashed_runs
    FROM ingest_runs GROUP BY ALL
) USING (pipeline_name)
FULL JOIN (
    SELECT pipeline_name, sum(refused) AS quarantine_rows,
        first(failed_rule ORDER BY refused DESC, failed_rule) AS top_rule
    FROM (
        SELECT pipeline_name, failed_rule, count(*) AS refused FROM quarantine_events GROUP BY ALL
    )
    GROUP BY ALL
) USING (pipeline_name)
