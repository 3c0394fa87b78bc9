SELECT * EXCLUDE (run_kind) FROM run_summaries WHERE run_kind = 'resumed'
