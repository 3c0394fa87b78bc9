SELECT pipeline_name, page_no, rule_name, len(found) = 0 AS passed, len(found) AS offenders,
    CASE
        WHEN passed THEN praise
        WHEN rule_name = 'schema' THEN found[1]
        ELSE complaint || array_to_string(found, ', ')
    END AS message
FROM (
    SELECT pipeline_name, page_no,
        unnest(['schema', 'required_fields', 'freshness', 'uniqueness']) AS rule_name,
        unnest(['record schema is valid', 'required payload fields present',
                'events are within freshness window', 'event_id values are unique']) AS praise,
        unnest([NULL, 'missing required payload fields for: ', 'stale events beyond 30 days: ',
                'duplicate event_id values: ']) AS complaint,
        coalesce(unnest([malformed, incomplete, stale, repeated]), []) AS found
    FROM (
        SELECT pipeline_name, page_no,
            list(schema_fault ORDER BY pos) FILTER (schema_fault IS NOT NULL) AS malformed,
            list(id ORDER BY pos) FILTER (field_fault IS NOT NULL) AS incomplete,
            list(id ORDER BY pos) FILTER (age_fault IS NOT NULL) AS stale,
            list(DISTINCT id ORDER BY id) FILTER (copies > 1) AS repeated
        FROM (
            SELECT *, coalesce(event_id, '') AS id,
                count(*) OVER (PARTITION BY pipeline_name, page_no, id) AS copies
            FROM judged_inputs
            WHERE origin = 'feed'
        )
        GROUP BY ALL
    )
)
