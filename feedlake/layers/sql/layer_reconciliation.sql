SELECT make_timestamp(epoch_us(occurred_at))::DATE AS event_date, count(*) AS bronze_rows,
    count(*) FILTER (hidden) AS hidden_rows,
    count(*) FILTER (NOT hidden AND value_type IS NULL) AS valueless_rows,
    count(value_type) FILTER (NOT hidden) AS silver_rows,
    sum(event_value) FILTER (hidden) AS hidden_value
FROM (SELECT *, event_id IN (SELECT event_id FROM quarantine_events) AS hidden FROM raw_events)
LEFT JOIN payload_values USING (payload)
GROUP BY ALL
