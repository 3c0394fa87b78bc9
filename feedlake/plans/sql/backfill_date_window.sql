SELECT event_date,
    coalesce(earlier.event_count, 0) AS count_before, coalesce(later.event_count, 0) AS count_after,
    earlier.total_value AS total_before, later.total_value AS total_after
FROM gold_daily_metrics earlier
FULL JOIN (FROM gold_after_runs WHERE run_kind = 'window') later USING (event_date)
