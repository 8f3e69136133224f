-- Every raw record with its fields typed; `raw` is the record as it was written.
WITH checked AS (
    SELECT raw,
           regexp_extract(
               regexp_replace(trim(timestamp, ' '), '^(.{11}\d\d:\d\d)([Z+-])', '\1:00\2'),
               '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?$'
           ) AS time_text,
           list_transform([wind_speed, wind_direction, power_output], lambda text: regexp_extract(
               trim(text, ' '), '(?i)^([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?infinity)$'
           )) AS numbers
    FROM raw_readings raw
)
SELECT regexp_extract(raw.source_file, 'data_group_([0-9]+)', 1) AS data_group,
       nullif(raw.turbine_id, '') AS turbine_id,
       CASE WHEN regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$')
            THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_cast(time_text AS TIMESTAMP)
       END AS timestamp,
       timestamp::DATE AS date,
       try_cast(numbers[1] AS DOUBLE) AS wind_speed,
       try_cast(numbers[2] AS DOUBLE) AS wind_direction,
       try_cast(numbers[3] AS DOUBLE) AS power_output,
       raw.source_file, raw
FROM checked
