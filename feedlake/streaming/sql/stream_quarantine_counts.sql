SELECT pipeline_name, make_timestamp(epoch_us(quarantined_at))::DATE AS quarantine_date,
    failed_rule,
    count(*) AS row_count, max(quarantined_at) AS last_at
FROM quarantine_events
GROUP BY ALL
