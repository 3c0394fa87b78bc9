WITH cut_short AS (
    SELECT pipeline_name, count(*) AS pages_read, sum(landed)::BIGINT AS records_ingested,
        sum(duplicates)::BIGINT AS duplicates_skipped,
        sum(quarantined)::BIGINT AS records_quarantined,
        arg_max(next_cursor, read_order) AS final_cursor
    FROM page_outcomes
    WHERE run_kind = 'resumed' AND read_order <= 3
    GROUP BY ALL
    HAVING pages_read = 3 AND NOT bool_or(is_end)
)
SELECT *, true AS capped FROM cut_short
UNION ALL
SELECT *, false FROM ingest_incremental ANTI JOIN cut_short USING (pipeline_name)
