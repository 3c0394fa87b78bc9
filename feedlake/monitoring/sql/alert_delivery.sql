SELECT pipeline_name, event_type, alert_ref, first_success IS NOT NULL AS delivered,
    coalesce(first_success, 3) AS attempts, statuses[attempts] AS last_status
FROM alert_outbox
LEFT JOIN (
    SELECT pipeline_name, event_type, alert_ref,
        min(attempt) FILTER (attempt BETWEEN 1 AND 3 AND status BETWEEN 200 AND 299)
            AS first_success,
        [max(status) FILTER (attempt = 1), max(status) FILTER (attempt = 2),
            max(status) FILTER (attempt = 3)] AS statuses
    FROM webhook_responses
    GROUP BY pipeline_name, event_type, alert_ref
) USING (pipeline_name, event_type, alert_ref)
