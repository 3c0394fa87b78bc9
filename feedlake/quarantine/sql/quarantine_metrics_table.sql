WITH scoped AS (
    SELECT *, unnest([false, true]) AS filtered, unnest(['', pipeline_name]) AS feed_filter
    FROM quarantine_events
), counted AS (
    SELECT false AS filtered, '' AS feed_filter, 'total_records' AS section_name, '' AS label,
        count(*) AS row_count
    FROM quarantine_events
    UNION ALL
    SELECT true, pipeline_name, 'total_records', '', count(*) FROM quarantine_events GROUP BY ALL
    UNION ALL
    SELECT false, '', 'by_pipeline', pipeline_name, count(*) FROM quarantine_events GROUP BY ALL
    UNION ALL
    SELECT filtered, feed_filter, 'by_failed_rule', failed_rule, count(*) FROM scoped GROUP BY ALL
), newest AS (
    SELECT *,
        row_number() OVER (PARTITION BY filtered, feed_filter ORDER BY quarantined_at DESC, run_id)
            AS age
    FROM scoped
    QUALIFY age <= 5
)
SELECT filtered, feed_filter, section_name,
    row_number() OVER (
        PARTITION BY filtered, feed_filter, section_name ORDER BY row_count DESC, label
    )
        AS place,
    label, row_count
FROM counted
UNION ALL
SELECT filtered, feed_filter, 'recent_run_ids',
    row_number() OVER (PARTITION BY filtered, feed_filter ORDER BY min(age)), run_id, NULL
FROM newest
GROUP BY filtered, feed_filter, run_id
