SELECT sample_id, data_group, turbine_id, timestamp, power_output, avg_power, std_power
FROM valid_samples JOIN stream_daily_summary USING (data_group, turbine_id, date)
WHERE std_power > 0 AND abs(power_output - avg_power) > 2 * std_power
