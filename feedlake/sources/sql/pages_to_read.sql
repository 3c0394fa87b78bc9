-- The pages that each kind of run reads.
SELECT run_kind, p.*, row_number() OVER reading AS read_order
FROM linked_pages p
JOIN (
    SELECT run_kind, pipeline_name, min(page_no) AS first_page
    FROM start_cursors JOIN feed_pages USING (pipeline_name, page_cursor)
    GROUP BY ALL
) USING (pipeline_name)
WHERE page_no >= first_page
WINDOW reading AS (PARTITION BY run_kind, pipeline_name ORDER BY page_no)
QUALIFY sum(is_end::INT) OVER reading - is_end::INT = 0
