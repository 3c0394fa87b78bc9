WITH bodies AS (
    SELECT DISTINCT dump_id, pipeline_name, try_cast(body AS JSON) AS page,
        json_type(page, '$.records') IS DISTINCT FROM 'ARRAY' AS corrupt
    FROM page_dumps
)
SELECT dump_id, pos, pipeline_name, corrupt,
    element ->> '$.event_id' AS event_id,
    element ->> '$.occurred_at' AS occurred_at,
    (element -> '$.payload')::VARCHAR AS payload,
    json_type(element, '$.payload.value') IS NOT NULL AS has_value,
    next_cursor
FROM (
    SELECT dump_id, pipeline_name, corrupt, page ->> '$.next_cursor' AS next_cursor,
        unnest(page -> '$.records[*]') AS element,
        unnest(range(json_array_length(page, '$.records')::BIGINT)) AS pos
    FROM bodies WHERE NOT corrupt
)
UNION ALL BY NAME
SELECT dump_id, -1 AS pos, pipeline_name, corrupt FROM bodies WHERE corrupt
