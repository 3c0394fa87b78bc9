SELECT * FROM gold_daily_metrics
