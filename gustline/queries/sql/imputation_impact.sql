WITH observed AS (
    SELECT data_group, turbine_id, date,
           reading_count AS observed_count, avg_power AS observed_avg_power,
           count(*) FILTER (std_power > 0 AND abs(power_output - avg_power) > 2 * std_power)
               AS observed_anomaly_count
    FROM observed_daily_statistics JOIN silver_valid_readings USING (data_group, turbine_id, date)
    GROUP BY ALL
), placeholders AS (
    SELECT data_group, turbine_id, date,
           count(*) FILTER (is_imputed) AS imputed_count,
           count(*) FILTER (NOT is_imputed) AS unfilled_count
    FROM silver_imputed_readings
    WHERE is_missing_row
    GROUP BY ALL
)
SELECT data_group, turbine_id, date, observed_count, imputed_count, unfilled_count,
       observed_avg_power, avg_power, observed_anomaly_count, anomaly_count
FROM placeholders
JOIN observed USING (data_group, turbine_id, date)
JOIN gold_daily_summary USING (data_group, turbine_id, date)
