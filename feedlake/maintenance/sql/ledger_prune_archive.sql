SELECT pipeline_name, count(*) FILTER (kept) AS kept_ids,
    count(*) FILTER (NOT kept) AS archived_ids,
    min(processed_at) FILTER (kept) AS oldest_kept_at,
    count(served) FILTER (NOT kept) AS still_served
FROM (
    SELECT *, processed_at >= TIMESTAMPTZ '2026-06-15 12:00:00+00' AS kept FROM processed_event_ids
)
LEFT JOIN (
    SELECT DISTINCT pipeline_name, coalesce(event_id, '') AS event_id,
        true AS served FROM feed_records
) USING (pipeline_name, event_id)
GROUP BY pipeline_name
