WITH fields AS (
    SELECT source_file, raw.appended_at,
           unnest(['timestamp', 'wind_speed', 'wind_direction', 'power_output']) AS field_name,
           unnest([raw.timestamp, raw.wind_speed, raw.wind_direction, raw.power_output])
               AS raw_value,
           unnest([epoch(timestamp), wind_speed, wind_direction, power_output]) AS parsed
    FROM typed_records
)
SELECT field_name, raw_value, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count, min(appended_at) AS first_appended_at
FROM fields
WHERE raw_value <> '' AND parsed IS NULL
GROUP BY ALL
