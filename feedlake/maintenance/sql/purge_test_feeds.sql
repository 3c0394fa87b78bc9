SELECT pipeline_name, count(updated_at) > 0 AS checkpoint_before,
    checkpoint_before AND NOT starts_with(pipeline_name, 'test-') AS checkpoint_after,
    count(event_id) AS ledger_before,
    if(starts_with(pipeline_name, 'test-'), 0, ledger_before) AS ledger_after
FROM feed_checkpoints FULL JOIN processed_event_ids USING (pipeline_name)
GROUP BY pipeline_name
