-- Each checkpoint file with whether it is readable, its cursor and its distinct ids.
SELECT pipeline_name,
    coalesce(json_type(document) = 'OBJECT', false) AS file_ok,
    if(json_type(document, '$.cursor') = 'VARCHAR', document ->> '$.cursor', '') AS saved_cursor,
    coalesce(list_distinct([
        json_extract_string(id, '$') FOR id IN json_extract(document, '$.processed_ids[*]')
        IF json_type(id) = 'VARCHAR'
    ]), []) AS ids
FROM (SELECT pipeline_name, try_cast(body AS JSON) AS document FROM checkpoint_files)
