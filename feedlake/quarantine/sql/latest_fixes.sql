-- The latest fix for each id of a feed, judged, with the number of the id's quarantine rows.
SELECT pipeline_name, event_id, fix_id, fix_action, failed_rule,
    (
        SELECT count(*) FROM quarantine_events q
        WHERE q.pipeline_name = f.pipeline_name AND q.event_id = f.event_id
    ) AS held_rows
FROM judged_inputs f
WHERE origin = 'fix'
QUALIFY row_number() OVER (
    PARTITION BY pipeline_name, event_id ORDER BY submitted_at DESC, fix_id DESC
) = 1
