SELECT data_group, turbine_id, timestamp, model_id, wind_speed, power_output, expected_power,
       if(power_output < expected_power, 'under', 'over') AS kind
FROM assessed_readings
WHERE abs(power_output - expected_power) > 0.2 * rated_power + 1e-9
