WITH second_pages AS (
    SELECT p.*
    FROM linked_pages p
    JOIN (
        SELECT pipeline_name, min(page_no) AS first_page
        FROM ingest_incremental JOIN feed_pages USING (pipeline_name)
        WHERE page_cursor = final_cursor
        GROUP BY ALL
    ) USING (pipeline_name)
    WHERE page_no >= first_page
    QUALIFY sum(is_end::INT) OVER (PARTITION BY pipeline_name ORDER BY page_no) - is_end::INT = 0
), new_ids AS (
    SELECT pipeline_name, first(failed_rule IS NULL ORDER BY page_no, pos) AS lands,
        list(page_no ORDER BY page_no)[2] = min(page_no) AS copied_on_page
    FROM (SELECT * REPLACE (coalesce(event_id, '') AS event_id) FROM judged_inputs)
    SEMI JOIN second_pages USING (pipeline_name, page_no)
    ANTI JOIN ledger_after_run USING (pipeline_name, event_id)
    GROUP BY pipeline_name, event_id
)
SELECT pipeline_name,
    count(page_no) + 1 - count(*) FILTER (is_end) AS pages_read,
    count(*) FILTER (lands) AS records_ingested,
    (coalesce(sum(record_count), 0) - count(lands) - count(*) FILTER (lands AND copied_on_page))
        ::BIGINT AS duplicates_skipped,
    count(*) FILTER (NOT lands OR copied_on_page) AS records_quarantined,
    coalesce(max(if(record_count > 0, page_cursor, next_cursor)) FILTER (is_end), '')
        AS final_cursor
FROM (
    SELECT pipeline_name FROM ingest_incremental
    UNION ALL BY NAME FROM second_pages
    UNION ALL BY NAME FROM new_ids
)
GROUP BY pipeline_name
