-- Each page with whether it ends its feed, the page that follows it, and its number of records.
SELECT p.*,
    coalesce(p.next_cursor, '') IN ('', p.page_cursor) AS is_end,
    if(is_end, NULL, served.page_no) AS successor,
    coalesce(counted.records, 0) AS record_count
FROM feed_pages p
LEFT JOIN (
    SELECT pipeline_name, page_cursor AS next_cursor, min(page_no) AS page_no
    FROM feed_pages GROUP BY ALL
) served USING (pipeline_name, next_cursor)
LEFT JOIN (
    SELECT pipeline_name, page_no, count(*) AS records FROM feed_records GROUP BY ALL
) counted
    ON counted.pipeline_name = p.pipeline_name AND counted.page_no = p.page_no
