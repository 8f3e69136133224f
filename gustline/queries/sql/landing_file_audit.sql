SELECT file_name,
       regexp_extract(file_name, 'data_group_([0-9]+)', 1) AS data_group,
       count(*) FILTER (line_no = 1 AND fields =
           ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output']
       ) = 1 AS header_ok,
       count(*) FILTER (line_no > 1) AS record_count,
       count(*) FILTER (line_no > 1 AND len(fields) < 5) AS short_count,
       count(*) FILTER (line_no > 1 AND len(fields) > 5) AS long_count,
       count(*) FILTER (line_no > 1 AND fields[1] = 'timestamp') AS repeated_header_count
FROM landing_files LEFT JOIN uploaded_lines USING (file_name)
GROUP BY file_name
