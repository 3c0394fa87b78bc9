-- Each record with the message of each rule that it fails, and with its first failure.
SELECT *,
    CASE
        WHEN regexp_full_match(coalesce(event_id, ''), '[\pZ\t-\r\x1c-\x1f\x85]*')
            THEN 'event_id must be non-empty'
        WHEN regexp_full_match(coalesce(occurred_at, ''), '[\pZ\t-\r\x1c-\x1f\x85]*')
            THEN 'occurred_at must be non-empty'
        WHEN json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT'
            THEN 'payload must be an object'
        WHEN event_time IS NULL THEN 'occurred_at must be a timestamp'
    END AS schema_fault,
    CASE WHEN json_type(try_cast(payload AS JSON), '$.value') IS NULL
        THEN concat('missing required payload fields for: ', event_id)
    END AS field_fault,
    CASE WHEN event_time < TIMESTAMPTZ '2026-06-15 12:00:00+00'
        THEN concat('stale events beyond 30 days: ', event_id)
    END AS age_fault,
    CASE
        WHEN schema_fault IS NOT NULL THEN 'schema'
        WHEN field_fault IS NOT NULL THEN 'required_fields'
        WHEN age_fault IS NOT NULL THEN 'freshness'
    END AS failed_rule,
    coalesce(schema_fault, field_fault, age_fault) AS failure_message
FROM timed_inputs
