SELECT pipeline_name, page_no, read_order, record_count, is_end
FROM pages_to_read
WHERE run_kind = 'resumed'
