-- Where each feed starts in each kind of run: resumed, from the first page, or on file storage.
SELECT unnest(['resumed', 'reset']) AS run_kind, pipeline_name,
    unnest([coalesce(saved_cursor, ''), '']) AS page_cursor
FROM (SELECT DISTINCT pipeline_name FROM feed_pages)
FULL JOIN feed_checkpoints USING (pipeline_name)
UNION ALL
SELECT 'file', pipeline_name, coalesce(saved_cursor, '')
FROM (SELECT DISTINCT pipeline_name FROM feed_pages)
FULL JOIN checkpoint_documents USING (pipeline_name)
WHERE file_ok IS NOT FALSE
