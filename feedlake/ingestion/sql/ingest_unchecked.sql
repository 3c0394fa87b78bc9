SELECT pipeline_name, pages_read, count(pos) AS records_ingested,
    s.records_ingested + s.duplicates_skipped + s.records_quarantined - count(pos)
        AS duplicates_skipped,
    0::BIGINT AS records_quarantined, final_cursor
FROM ingest_incremental s LEFT JOIN remaining_records USING (pipeline_name)
GROUP BY pipeline_name, pages_read, s.records_ingested, s.duplicates_skipped, s.records_quarantined,
    final_cursor
