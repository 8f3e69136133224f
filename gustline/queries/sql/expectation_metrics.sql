WITH passes AS (
    SELECT count(*) AS total,
           count(timestamp) AS valid_timestamp,
           count(turbine_id) AS valid_turbine_id,
           count(*) FILTER (wind_speed BETWEEN 0 AND 60) AS valid_wind_speed_range,
           count(*) FILTER (wind_direction BETWEEN 0 AND 360) AS valid_wind_direction_range,
           count(*) FILTER (power_output BETWEEN 0 AND 10) AS valid_power_output_range
    FROM judged_readings
    WHERE is_kept
)
SELECT rule_name, passed_count, total - passed_count AS failed_count
FROM (UNPIVOT passes ON COLUMNS('^valid_') INTO NAME rule_name VALUE passed_count)
