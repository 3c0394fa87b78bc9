WITH RECURSIVE finite AS (
    SELECT pipeline_name, page_no, if(is_end, 'ends', 'dangles') AS fate, page_no AS last_page_no,
        0::BIGINT AS hops
    FROM linked_pages WHERE successor IS NULL
    UNION ALL
    SELECT p.pipeline_name, p.page_no, fate, last_page_no, hops + 1
    FROM finite f
    JOIN linked_pages p ON p.pipeline_name = f.pipeline_name AND p.successor = f.page_no
)
SELECT pipeline_name, page_no, coalesce(fate, 'loops') AS fate, last_page_no, hops
FROM feed_pages LEFT JOIN finite USING (pipeline_name, page_no)
