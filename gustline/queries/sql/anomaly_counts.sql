SELECT data_group, turbine_id, date, anomaly_count
FROM gold_daily_summary
