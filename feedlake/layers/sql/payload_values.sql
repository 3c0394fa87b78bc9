-- Each distinct payload that has a top-level value, with its JSON type and its exact decimal.
-- Numbers are put in quotes first, so that they don't pass through a double.
WITH payloads AS (
    SELECT payload, array_to_string([
        if(regexp_matches(token, '^[-0-9]'), '"#' || token || '"', token)
        FOR token IN regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|[-0-9][-+.eE0-9]*|[^-"0-9]+')
    ], '') AS quoted
    FROM (SELECT payload FROM raw_events UNION SELECT payload FROM feed_records)
    WHERE json_valid(payload)
)
SELECT payload,
    CASE m.type
        WHEN 'VARCHAR' THEN if((m.value ->> '$') LIKE '#%', 'number', 'string')
        WHEN 'ARRAY' THEN 'list'
        ELSE lower(m.type)
    END AS value_type,
    try_cast(
        regexp_extract(m.value ->> '$', '^#? *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
        AS DECIMAL(38, 9)
    ) AS event_value
FROM payloads, json_each(quoted) m
WHERE m.key = 'value'
QUALIFY m.id = max(m.id) OVER (PARTITION BY payload)
