WITH named AS (
    SELECT pipeline_name, event_id, count(*) OVER (PARTITION BY pipeline_name) AS ids
    FROM processed_event_ids
    WHERE NOT regexp_full_match(event_id, '[\pZ\t-\r\x1c-\x1f\x85]*')
)
SELECT a.pipeline_name AS feed_a, b.pipeline_name AS feed_b, count(*) AS shared_ids,
    a.ids AS ids_a, b.ids AS ids_b, count(*) / (a.ids + b.ids - count(*)) AS jaccard
FROM named a JOIN named b ON a.event_id = b.event_id AND a.pipeline_name < b.pipeline_name
GROUP BY feed_a, feed_b, ids_a, ids_b
