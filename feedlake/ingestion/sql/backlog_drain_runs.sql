SELECT pipeline_name, (read_order + 9) // 10 AS run_no, count(*) AS pages_read,
    sum(landed)::BIGINT AS records_ingested,
    sum(duplicates)::BIGINT AS duplicates_skipped,
    sum(quarantined)::BIGINT AS records_quarantined,
    (sum(sum(record_count)) OVER (PARTITION BY pipeline_name ORDER BY run_no DESC)
        - sum(record_count))::BIGINT AS records_left
FROM page_outcomes
WHERE run_kind = 'resumed'
GROUP BY pipeline_name, run_no
