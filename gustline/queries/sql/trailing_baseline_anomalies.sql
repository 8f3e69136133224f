WITH baselines AS (
    SELECT data_group, turbine_id, date + days_later AS date,
           count(*) AS baseline_count,
           avg(power_output) AS baseline_avg,
           stddev_samp(power_output) AS baseline_std
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_later FROM silver_valid_readings)
    GROUP BY 1, 2, 3
    HAVING count(*) >= 24 AND min(power_output) < max(power_output)
)
SELECT data_group, turbine_id, timestamp, power_output, baseline_count, baseline_avg, baseline_std
FROM silver_valid_readings JOIN baselines USING (data_group, turbine_id, date)
WHERE abs(power_output - baseline_avg) > 2 * baseline_std + 1e-9
