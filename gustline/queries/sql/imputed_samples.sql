WITH merged AS (
    SELECT *, false AS is_missing_row FROM valid_samples
    UNION ALL BY NAME
    SELECT data_group, turbine_id, date, missing_timestamp AS timestamp, true AS is_missing_row
    FROM stream_missing_intervals
), numbered AS (
    SELECT *, count(power_output) OVER (PARTITION BY data_group, turbine_id ORDER BY timestamp) AS n
    FROM merged
)
-- A stretch is one reading and the placeholders that follow it.
SELECT data_group, turbine_id, timestamp, date,
       if(count(*) OVER stretch - 1 <= 18, max(wind_speed) OVER stretch, wind_speed) AS wind_speed,
       if(count(*) OVER stretch - 1 <= 18, max(wind_direction) OVER stretch, wind_direction)
           AS wind_direction,
       if(count(*) OVER stretch - 1 <= 18, max(power_output) OVER stretch, power_output)
           AS power_output,
       is_missing_row,
       is_missing_row AND count(*) OVER stretch - 1 <= 18 AS is_imputed
FROM numbered
WINDOW stretch AS (PARTITION BY data_group, turbine_id, n)
