SELECT table_name, data_group, count(*) AS row_count
FROM (
    SELECT 'bronze_turbine_data' AS table_name, data_group FROM bronze_snapshot
    UNION ALL SELECT 'silver_turbine_data', data_group FROM silver_valid_readings
    UNION ALL SELECT 'silver_quarantine_turbine_data', data_group FROM silver_quarantine_readings
    UNION ALL SELECT 'silver_missing_intervals', data_group FROM silver_missing_intervals
    UNION ALL SELECT 'silver_imputed_turbine_data', data_group FROM silver_imputed_readings
    UNION ALL SELECT 'gold_turbine_summary', data_group FROM gold_daily_summary
    UNION ALL SELECT 'gold_turbine_anomalies', data_group FROM gold_power_anomalies
    UNION ALL SELECT 'gold_turbine_data_quality_summary', data_group FROM gold_quality_summary
)
GROUP BY ALL
