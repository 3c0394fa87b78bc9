SELECT pipeline_name, run_date, if(count(done_at) = 3, max(done_at), NULL) AS completed_at,
    coalesce(epoch_us(completed_at) < epoch_us(run_date + INTERVAL 8 HOUR), false) AS sla_met,
    sum(failures)::BIGINT AS failed_attempts,
    CASE
        WHEN completed_at IS NULL THEN 'high'
        WHEN max(last_try) > 3 THEN 'medium'
        WHEN failed_attempts > 0 THEN 'low'
        ELSE 'none'
    END AS severity
FROM (
    SELECT pipeline_name, run_date, task_id,
        min(ended_at)
            FILTER (task_state = 'success' AND task_id IN ('ingest', 'transform', 'contracts'))
            AS done_at,
        count(DISTINCT try_number) FILTER (task_state = 'failed') AS failures,
        max(try_number) AS last_try
    FROM task_attempts
    GROUP BY ALL
)
GROUP BY pipeline_name, run_date
