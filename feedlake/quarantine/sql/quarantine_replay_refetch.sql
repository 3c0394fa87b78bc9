SELECT pipeline_name, event_id, held_rows AS rows_released,
    CASE
        WHEN count(pos) = 0 THEN 'not_served'
        WHEN count(r.failed_rule) > 0 THEN 'quarantined'
        ELSE 'recovered'
    END AS outcome,
    max(r.failed_rule) AS failed_rule, min(page_no) AS page_no,
    first(pos ORDER BY page_no, pos) AS pos
FROM latest_fixes
LEFT JOIN (FROM routed_records WHERE run_kind = 'all pages') r USING (pipeline_name, event_id)
WHERE fix_action = 'refetch' AND held_rows > 0
GROUP BY pipeline_name, event_id, held_rows
