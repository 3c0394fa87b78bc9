WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY pipeline_name) AS feed_objects
    FROM feed_records WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT pipeline_name, page_no, feed_objects, m.key AS member_name,
        CASE
            WHEN m.type IN ('NULL', 'BOOLEAN', 'OBJECT') THEN lower(m.type)
            WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type = 'ARRAY' THEN 'list'
            ELSE 'number'
        END AS json_type
    FROM objects, json_each(payload) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY pipeline_name, page_no, pos, m.key)
)
SELECT pipeline_name, member_name, json_type, count(*) AS record_count,
    min(page_no) AS first_page_no, max(page_no) AS last_page_no,
    count(*) / any_value(feed_objects) AS share,
    count(*) FILTER (json_type <> 'null') OVER (PARTITION BY pipeline_name, member_name) > 1
        AS mixed_types
FROM members
GROUP BY pipeline_name, member_name, json_type
