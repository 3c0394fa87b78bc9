-- The pages that each kind of run reads, with the number of records of each outcome.
SELECT p.*,
    count(*) FILTER (outcome = 'landed') AS landed,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'quarantined') AS quarantined
FROM pages_to_read p LEFT JOIN routed_records USING (run_kind, pipeline_name, page_no)
GROUP BY ALL
