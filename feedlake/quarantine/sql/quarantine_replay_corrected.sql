WITH fixes AS (
    SELECT *, held_rows > 0 AND failed_rule IS NULL AS accepted
    FROM latest_fixes WHERE fix_action = 'correct'
)
SELECT pipeline_name, event_id, fix_id,
    CASE
        WHEN held_rows = 0 THEN 'not_quarantined'
        WHEN NOT accepted THEN 'still_invalid'
        WHEN event_id IN (SELECT event_id FROM raw_events)
            OR fix_id > min(fix_id) OVER (PARTITION BY event_id, accepted) THEN 'already_landed'
        ELSE 'inserted'
    END AS outcome,
    if(held_rows > 0, failed_rule, NULL) AS failed_rule,
    if(accepted, held_rows, 0) AS rows_released,
    event_id IN (
        SELECT event_id FROM quarantine_events
        ANTI JOIN (FROM fixes WHERE accepted) USING (pipeline_name, event_id)
    ) AS still_blocked
FROM fixes
