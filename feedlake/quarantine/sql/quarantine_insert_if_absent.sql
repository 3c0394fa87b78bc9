SELECT pipeline_name, event_id, run_id, occurred_at, payload, failed_rule, failure_message,
    quarantined_at, false AS inserted
FROM quarantine_events
UNION ALL
SELECT pipeline_name, event_id, run_id, event_time, payload, failed_rule, failure_message,
    TIMESTAMPTZ '2026-07-15 12:00:00+00', true
FROM (
    SELECT file_name, line_no, entry ->> '$.pipeline_name' AS pipeline_name,
        entry ->> '$.event_id' AS event_id, entry ->> '$.run_id' AS run_id, event_time,
        (entry -> '$.payload')::VARCHAR AS payload, entry ->> '$.failed_rule' AS failed_rule,
        entry ->> '$.failure_message' AS failure_message
    FROM line_entries LEFT JOIN timed_inputs USING (file_name, line_no)
    WHERE json_type(entry, '$.payload') IS NOT NULL
        AND json_type(
            entry,
            ['$.event_id', '$.failed_rule', '$.failure_message', '$.pipeline_name', '$.run_id']
        ) = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
)
ANTI JOIN quarantine_events USING (pipeline_name, event_id, run_id)
QUALIFY row_number() OVER (
    PARTITION BY pipeline_name, event_id, run_id ORDER BY file_name, line_no
) = 1
