SELECT nullif(timestamp, '') AS timestamp,
       nullif(turbine_id, '') AS turbine_id,
       nullif(wind_speed, '') AS wind_speed,
       nullif(wind_direction, '') AS wind_direction,
       nullif(power_output, '') AS power_output,
       regexp_extract(source_file, 'data_group_([0-9]+)', 1) AS data_group,
       source_file
FROM raw_readings
