SELECT data_group, turbine_id, date, timestamp, power_output, avg_power, std_power,
       CASE WHEN std_power IS NULL THEN false
            WHEN power_output IS NULL THEN NULL
            WHEN std_power = 0 THEN false
            ELSE abs(power_output - avg_power) > 2 * std_power
       END AS is_anomaly
FROM silver_imputed_readings JOIN gold_daily_summary USING (data_group, turbine_id, date)
