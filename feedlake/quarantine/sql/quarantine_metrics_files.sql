SELECT file_name, 'total_records' AS section_name, 1::BIGINT AS place, '' AS label,
    count(entry) AS row_count
FROM quarantine_lines LEFT JOIN line_entries USING (file_name, line_no)
GROUP BY file_name
UNION ALL
SELECT file_name, section_name,
    row_number() OVER (PARTITION BY file_name, section_name ORDER BY count(*) DESC, min(line_no)),
    label, count(*)
FROM (
    SELECT *,
        if(json_type(entry, path) IS NULL, 'unknown', coalesce(entry ->> path, 'None')) AS label
    FROM (
        SELECT *, unnest(['by_failed_rule', 'by_pipeline']) AS section_name,
            unnest(['$.failed_rule', '$.pipeline_name']) AS path
        FROM line_entries
    )
)
GROUP BY file_name, section_name, label
UNION ALL
SELECT file_name, 'recent_run_ids',
    row_number() OVER (PARTITION BY file_name ORDER BY max(line_no) DESC) AS place,
    entry ->> '$.run_id' AS label, NULL
FROM line_entries
WHERE json_type(entry, '$.run_id') = 'VARCHAR'
GROUP BY file_name, label
QUALIFY place <= 5
