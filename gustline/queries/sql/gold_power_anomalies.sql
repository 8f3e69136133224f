SELECT *, true AS is_anomaly
FROM silver_imputed_readings JOIN gold_daily_summary USING (data_group, turbine_id, date)
WHERE std_power > 0 AND abs(power_output - avg_power) > 2 * std_power
