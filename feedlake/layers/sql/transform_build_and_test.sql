WITH cells AS (
    SELECT 'raw_events' AS model_name,
        unnest(['event_id', 'occurred_at', 'payload']) AS column_name,
        unnest([event_id, occurred_at::VARCHAR, payload]) AS cell
    FROM raw_events
    UNION ALL
    SELECT 'stg_events', unnest(['event_id', 'occurred_at', 'event_value']),
        unnest([event_id, occurred_at::VARCHAR, event_value::VARCHAR])
    FROM silver_events
    UNION ALL
    SELECT 'fct_daily_event_metrics', unnest(['event_date', 'event_count', 'total_value']),
        unnest([event_date::VARCHAR, event_count::VARCHAR, total_value::VARCHAR])
    FROM gold_daily_metrics
), tests AS (
    SELECT model_name, unnest(list_append(tested, tested[1])) AS column_name,
        unnest(['not_null', 'not_null', 'not_null', 'unique']) AS test_name
    FROM (VALUES
        ('raw_events', ['event_id', 'occurred_at', 'payload']),
        ('stg_events', ['event_id', 'occurred_at', 'event_value']),
        ('fct_daily_event_metrics', ['event_date', 'event_count', 'total_value'])
    ) models(model_name, tested)
)
SELECT model_name, column_name, test_name, coalesce(sum(copies), 0)::BIGINT AS rows_checked,
    if(
        test_name = 'unique',
        count(cell) FILTER (copies > 1),
        coalesce(sum(copies) FILTER (cell IS NULL), 0)
    )::BIGINT AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (model_name, column_name)
GROUP BY model_name, column_name, test_name
