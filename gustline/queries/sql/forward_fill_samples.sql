WITH traced AS (
    SELECT *,
           coalesce(wind_speed, wind_direction, power_output) IS NULL AS is_missing_row,
           count(coalesce(wind_speed, wind_direction, power_output)) OVER so_far AS n,
           last_value(wind_speed IGNORE NULLS) OVER so_far AS last_speed,
           last_value(wind_direction IGNORE NULLS) OVER so_far AS last_direction,
           last_value(power_output IGNORE NULLS) OVER so_far AS last_power
    FROM deduplicate_samples
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY data_group, turbine_id ORDER BY timestamp)
), decided AS (
    SELECT *,
           is_missing_row
               AND sum(is_missing_row::INT) OVER (PARTITION BY data_group, turbine_id, n) <= 3
               AS fills
    FROM traced
)
SELECT sample_id, data_group, turbine_id, timestamp,
       if(fills, last_speed, wind_speed) AS wind_speed,
       if(fills, last_direction, wind_direction) AS wind_direction,
       if(fills, last_power, power_output) AS power_output,
       is_missing_row,
       fills AND n > 0 AS is_imputed
FROM decided
