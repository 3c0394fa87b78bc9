SELECT pipeline_name, count(*) AS event_count, count(*) FILTER (behind >= 0) AS lost_events,
    count(*) FILTER (behind > 86400000000) AS lost_beyond_day,
    max(behind // 1000000) FILTER (behind >= 0) AS max_behind_seconds
FROM (
    SELECT pipeline_name,
        max(moment) OVER (
            PARTITION BY pipeline_name ORDER BY page_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) - moment AS behind
    FROM (
        SELECT pipeline_name, page_no, epoch_us(event_time) AS moment
        FROM timed_inputs
        WHERE origin = 'feed' AND event_id IS NOT NULL
            AND event_time <= TIMESTAMPTZ '2026-07-15 12:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY pipeline_name, event_id ORDER BY page_no, pos) = 1
    )
)
GROUP BY pipeline_name
