WITH RECURSIVE fetched AS (
    SELECT pipeline_name, min(page_no) AS page_no, [min(page_no)] AS so_far
    FROM feed_pages WHERE page_cursor = '' GROUP BY pipeline_name
    UNION ALL
    SELECT pipeline_name, successor, list_append(so_far, successor)
    FROM fetched JOIN linked_pages USING (pipeline_name, page_no)
    WHERE NOT list_contains(so_far, successor)
)
SELECT pipeline_name, page_no, pos, len(so_far) AS fetch_order, event_id, occurred_at, payload
FROM fetched JOIN feed_records USING (pipeline_name, page_no)
