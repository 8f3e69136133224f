SELECT turbine_id, floor(wind_speed * 2 + 0.5) / 2 AS speed_bin,
       count(*) AS reading_count, avg(wind_speed) AS avg_wind_speed,
       avg(power_output) AS avg_power, median(power_output) AS median_power,
       if(count(power_output) > 1 AND min(power_output) = max(power_output),
          0, stddev_samp(power_output)) AS std_power
FROM silver_valid_readings
GROUP BY ALL
