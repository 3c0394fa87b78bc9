SELECT DISTINCT pipeline_name, run_date, task_id, ended_at AS failed_at,
    printf('Task %s failed in DAG %s after retries', task_id, pipeline_name) AS message,
    recovered_at
FROM task_attempts
LEFT JOIN (
    SELECT pipeline_name, run_date, task_id, min(ended_at) AS recovered_at
    FROM task_attempts WHERE try_number > 3 AND task_state = 'success' GROUP BY ALL
) USING (pipeline_name, run_date, task_id)
WHERE try_number = 3 AND task_state = 'failed'
