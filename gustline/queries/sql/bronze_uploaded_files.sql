SELECT fields[1] AS timestamp, fields[2] AS turbine_id, fields[3] AS wind_speed,
       fields[4] AS wind_direction, fields[5] AS power_output,
       regexp_extract(file_name, 'data_group_([0-9]+)', 1) AS data_group,
       file_name AS source_file
FROM uploaded_lines
WHERE line_no > 1
