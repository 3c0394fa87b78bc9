SELECT pipeline_name, page_no AS bad_page_no,
    array_to_string([split_part(finding, ':', 1) FOR finding IN findings IF finding <> ''], ',')
        AS failed_rules,
    array_to_string(findings, '; ') AS report
FROM (
    SELECT pipeline_name, page_no, [
        'schema: ' || first(schema_fault ORDER BY pos) FILTER (schema_fault IS NOT NULL),
        'required_fields: missing required payload fields for: '
            || string_agg(event_id, ', ' ORDER BY pos) FILTER (field_fault IS NOT NULL),
        'uniqueness: duplicate event_id values: '
            || string_agg(DISTINCT event_id, ', ' ORDER BY event_id) FILTER (copies > 1),
        'freshness: stale events beyond 30 days: '
            || string_agg(event_id, ', ' ORDER BY pos) FILTER (age_fault IS NOT NULL)
    ] AS findings
    FROM remaining_records
    GROUP BY pipeline_name, page_no
    HAVING bool_or(failed_rule IS NOT NULL OR copies > 1)
)
QUALIFY page_no = min(page_no) OVER (PARTITION BY pipeline_name)
