SELECT pipeline_name, coalesce(early, 0)::BIGINT AS quarantined_first,
    records_quarantined AS quarantined_second,
    (SELECT count(*) FROM ledger_after_run l WHERE l.pipeline_name = s.pipeline_name) AS ledger_ids,
    records_ingested AS bronze_rows
FROM ingest_incremental s
LEFT JOIN (
    SELECT pipeline_name, sum(quarantined) AS early
    FROM (
        FROM page_outcomes WHERE run_kind = 'resumed'
        QUALIFY read_order <= ceil(count(*) OVER (PARTITION BY pipeline_name) / 2)
    )
    GROUP BY ALL
) USING (pipeline_name)
