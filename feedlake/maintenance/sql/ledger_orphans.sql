SELECT pipeline_name, event_id, processed_at
FROM processed_event_ids ANTI JOIN feed_checkpoints USING (pipeline_name)
