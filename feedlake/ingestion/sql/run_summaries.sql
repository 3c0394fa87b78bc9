-- Each feed's summary in each kind of run.
SELECT run_kind, pipeline_name,
    count(page_no) + 1 - count(*) FILTER (is_end) AS pages_read,
    coalesce(sum(landed), 0)::BIGINT AS records_ingested,
    coalesce(sum(duplicates), 0)::BIGINT AS duplicates_skipped,
    coalesce(sum(quarantined), 0)::BIGINT AS records_quarantined,
    coalesce(max(if(record_count > 0, p.page_cursor, next_cursor)) FILTER (is_end), '')
        AS final_cursor
FROM start_cursors LEFT JOIN page_outcomes p USING (run_kind, pipeline_name)
GROUP BY run_kind, pipeline_name
