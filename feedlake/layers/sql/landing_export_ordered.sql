SELECT event_id, row_number() OVER (ORDER BY occurred_at, event_id) AS export_order,
    replace(strftime(make_timestamp(epoch_us(occurred_at)), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
        AS occurred_at_text,
    payload
FROM raw_events
