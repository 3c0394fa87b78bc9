SELECT pipeline_name, if(merge_action = 'kept', saved_cursor, final_cursor) AS saved_cursor,
    if(merge_action = 'kept', updated_at, finished_at) AS updated_at, merge_action
FROM (
    SELECT *,
        CASE
            WHEN updated_at IS NULL THEN 'inserted'
            WHEN finished_at >= updated_at THEN 'updated'
            ELSE 'kept'
        END AS merge_action
    FROM feed_checkpoints
    FULL JOIN (
        FROM ingest_runs WHERE finished_at IS NOT NULL AND final_cursor IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY pipeline_name ORDER BY finished_at DESC, run_id DESC
        ) = 1
    ) USING (pipeline_name)
)
