SELECT event_date, load_date, row_number() OVER so_far AS revision_no, events_added,
    (sum(events_added) OVER so_far)::BIGINT AS count_so_far,
    sum(value_added) OVER so_far AS total_so_far
FROM (
    SELECT make_timestamp(epoch_us(occurred_at))::DATE AS event_date,
        make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
        count(*) AS events_added, sum(event_value) AS value_added
    FROM silver_events
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY event_date ORDER BY load_date)
