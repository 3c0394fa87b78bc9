WITH refusals AS (
    SELECT event_id, min(quarantined_at) AS first_at, max(quarantined_at) AS last_at
    FROM quarantine_events GROUP BY ALL
), days AS (
    SELECT make_timestamp(epoch_us(occurred_at))::DATE AS event_date,
        count(value_type) FILTER (ingested_at < cutoff AND coalesce(first_at >= cutoff, true))
            AS count_before,
        bool_or(greatest(ingested_at, last_at) >= cutoff) AS refreshed
    FROM (SELECT *, TIMESTAMPTZ '2026-07-13 00:00:00+00' AS cutoff FROM raw_events)
    LEFT JOIN payload_values USING (payload)
    LEFT JOIN refusals USING (event_id)
    GROUP BY ALL
)
SELECT * FROM gold_daily_metrics JOIN days USING (event_date)
