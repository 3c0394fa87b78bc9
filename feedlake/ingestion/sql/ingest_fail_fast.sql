SELECT pipeline_name, bad_page_no IS NOT NULL AS aborted, bad_page_no,
    count(pos) FILTER (bad_page_no IS NULL OR page_no < bad_page_no) AS records_landed,
    if(bad_page_no IS NULL, final_cursor, saved_cursor) AS cursor_after
FROM ingest_incremental
LEFT JOIN feed_checkpoints USING (pipeline_name)
LEFT JOIN (
    SELECT pipeline_name, page_no, pos,
        min(page_no) FILTER (failed_rule IS NOT NULL OR copies > 1)
            OVER (PARTITION BY pipeline_name) AS bad_page_no
    FROM remaining_records
) USING (pipeline_name)
GROUP BY ALL
