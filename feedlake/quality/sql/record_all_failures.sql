SELECT *
FROM (
    SELECT pipeline_name, page_no, pos,
        unnest(['schema', 'required_fields', 'freshness']) AS failed_rule,
        unnest([schema_fault, field_fault, age_fault]) AS failure_message
    FROM judged_inputs
    WHERE origin = 'feed'
)
WHERE failure_message IS NOT NULL
