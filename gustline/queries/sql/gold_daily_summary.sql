WITH days AS (
    SELECT data_group, turbine_id, date,
           min(power_output) AS min_power,
           max(power_output) AS max_power,
           avg(power_output) AS avg_power,
           if(count(power_output) > 1 AND min(power_output) = max(power_output),
              0, stddev_samp(power_output)) AS std_power,
           count(*) AS reading_count
    FROM silver_imputed_readings
    GROUP BY ALL
)
SELECT days.*,
       count(*) FILTER (std_power > 0 AND abs(power_output - avg_power) > 2 * std_power)
           AS anomaly_count
FROM days JOIN silver_imputed_readings USING (data_group, turbine_id, date)
GROUP BY ALL
