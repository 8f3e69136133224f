WITH carried AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS lag_hours FROM silver_valid_readings
)
SELECT a.data_group, lag_hours, count(*) AS pair_count,
       avg(abs(a.power_output - b.power_output)) AS mean_abs_error,
       sqrt(avg((a.power_output - b.power_output) ** 2)) AS rms_error
FROM carried a JOIN silver_valid_readings b
  ON a.data_group = b.data_group AND a.turbine_id = b.turbine_id
 AND a.timestamp + to_hours(lag_hours) = b.timestamp
GROUP BY ALL
