SELECT run_id, pipeline_name, started_at, if(empty_so_far = 3, 'outage', 'recovered') AS alert_kind,
    if(empty_so_far = 3, 3, lag(empty_so_far) OVER (PARTITION BY pipeline_name ORDER BY place))
        AS empty_runs
FROM counted_runs
QUALIFY empty_so_far IN (0, 3) AND empty_runs >= 3
