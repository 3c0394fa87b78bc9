SELECT event_date, event_count, total_value, avg_value,
    bool_and(value_count = event_count) OVER () AS tests_passed
FROM gold_after_runs
WHERE run_kind = 'resumed'
