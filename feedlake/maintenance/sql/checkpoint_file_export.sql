SELECT pipeline_name,
    count(event_id) OVER (PARTITION BY pipeline_name ORDER BY event_id) AS id_order,
    event_id, saved_cursor
FROM feed_checkpoints LEFT JOIN processed_event_ids USING (pipeline_name)
