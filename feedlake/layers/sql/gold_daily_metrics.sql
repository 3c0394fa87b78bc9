SELECT make_timestamp(epoch_us(occurred_at))::DATE AS event_date, count(*) AS event_count,
    sum(event_value) AS total_value,
    sum(event_value)::VARCHAR::DOUBLE / count(event_value) AS avg_value
FROM silver_events
GROUP BY event_date
