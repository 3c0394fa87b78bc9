SELECT run_id, pipeline_name, records_quarantined,
    sum(records_quarantined) OVER recent / count(*) OVER recent AS baseline,
    coalesce(
        records_quarantined * count(*) OVER recent > 3 * sum(records_quarantined) OVER recent
            AND records_quarantined > 3,
        false
    ) AS spike
FROM finished_runs
WINDOW recent AS (
    PARTITION BY pipeline_name ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
