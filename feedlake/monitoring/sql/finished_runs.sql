-- Each finished run once, with its missing values filled in.
SELECT DISTINCT run_id, pipeline_name, started_at, finished_at,
    coalesce(COLUMNS('pages_read|records_.*|duplicates_skipped'), 0),
    coalesce(final_cursor, '') AS final_cursor
FROM ingest_runs
WHERE finished_at IS NOT NULL
