SELECT pipeline_name, arg_min(run_id, place) AS first_run_id, min(started_at) AS first_started_at,
    max(started_at) AS last_started_at, count(*) AS run_count, bool_or(place = feed_runs) AS ongoing
FROM counted_runs
WHERE empty_so_far > 0
GROUP BY pipeline_name, place - empty_so_far
HAVING run_count >= 3
