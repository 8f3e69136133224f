WITH headers AS (
    SELECT file_name, fields AS names,
           list_transform(
               ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'],
               lambda name: coalesce(list_position(fields, name), 0)
           ) AS places
    FROM uploaded_lines
    WHERE line_no = 1
), layouts AS (
    SELECT *, list_filter(
        range(1, len(names) + 1), lambda i: names[i] IS NOT NULL AND NOT list_contains(places, i)
    ) AS extras
    FROM headers
)
SELECT fields[places[1]] AS timestamp, fields[places[2]] AS turbine_id,
       fields[places[3]] AS wind_speed, fields[places[4]] AS wind_direction,
       fields[places[5]] AS power_output,
       list_transform(extras, lambda i: names[i]) AS extra_names,
       list_transform(extras, lambda i: fields[i]) AS extra_values,
       regexp_extract(file_name, 'data_group_([0-9]+)', 1) AS data_group,
       file_name AS source_file
FROM uploaded_lines JOIN layouts USING (file_name)
WHERE line_no > 1
