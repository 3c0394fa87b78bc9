SELECT event_date, event_count, total_value, avg_value FROM gold_after_runs WHERE run_kind = 'reset'
