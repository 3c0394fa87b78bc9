SELECT event_id, sum(on_page)::BIGINT AS deliveries, count(DISTINCT pipeline_name) AS feed_count,
    count(*) AS page_count, max(on_page) AS most_on_a_page,
    (SELECT count(*) FROM raw_events b WHERE b.event_id = p.event_id) AS bronze_rows
FROM (SELECT event_id, pipeline_name, page_no, count(*) AS on_page FROM feed_records GROUP BY ALL) p
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING deliveries > 1
