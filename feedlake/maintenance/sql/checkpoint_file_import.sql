SELECT pipeline_name, file_ok, len(ids) AS ids_in_file,
    list_unique(list_concat(ids, known))::BIGINT - coalesce(len(known), 0) AS ids_added,
    if(file_ok, d.saved_cursor, c.saved_cursor) AS saved_cursor,
    list_unique(list_concat(ids, known))::BIGINT AS ledger_ids
FROM checkpoint_documents d
LEFT JOIN feed_checkpoints c USING (pipeline_name)
LEFT JOIN (SELECT pipeline_name, list(event_id) AS known FROM processed_event_ids GROUP BY ALL)
    USING (pipeline_name)
