SELECT pipeline_name, event_id, run_id, failed_rule,
    CASE
        WHEN regexp_full_match(event_id, '[\pZ\t-\r\x1c-\x1f\x85]*') OR occurred_at IS NULL
            OR json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'schema'
        WHEN NOT list_has_any(json_keys(document), ['value', 'amount']) THEN 'required_fields'
        WHEN occurred_at < TIMESTAMPTZ '2026-04-16 12:00:00+00' THEN 'freshness'
        WHEN failed_rule = 'uniqueness' THEN 'uniqueness'
    END AS new_rule,
    new_rule IS NULL AS replayable
FROM (SELECT *, try_cast(payload AS JSON) AS document FROM quarantine_events)
