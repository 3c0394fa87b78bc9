SELECT pipeline_name, coalesce(saved_cursor, '') AS saved_cursor,
    if(updated_at IS NULL, 0, coalesce(ids, 0)) AS known_ids, updated_at,
    age_micros // 1000000 - (age_micros % 1000000 < 0)::INT AS age_seconds,
    coalesce(age_micros > 86400000000, true) AS stale
FROM (
    SELECT *, epoch_us(TIMESTAMP '2026-07-15 12:00:00') - epoch_us(updated_at) AS age_micros
    FROM feed_checkpoints
)
FULL JOIN (SELECT pipeline_name, count(*) AS ids FROM processed_event_ids GROUP BY ALL)
    USING (pipeline_name)
FULL JOIN (SELECT DISTINCT pipeline_name FROM feed_pages) USING (pipeline_name)
