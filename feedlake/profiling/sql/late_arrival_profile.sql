SELECT load_date, row_count, early_rows, late_rows, lags[(len(lags) + 1) // 2] AS lag_p50,
    lags[(19 * len(lags) + 19) // 20] AS lag_p95, lags[-1] AS lag_max
FROM (
    SELECT make_timestamp(epoch_us(ingested_at))::DATE AS load_date, count(*) AS row_count,
        count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag >= 86400) AS late_rows,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (
        SELECT *, epoch_us(ingested_at) - epoch_us(occurred_at) AS micros,
            micros // 1000000 - (micros % 1000000 < 0)::INT AS lag
        FROM raw_events
    )
    GROUP BY ALL
)
