SELECT turbine_id, timestamp,
       count(*) AS copy_count,
       count(DISTINCT [wind_speed, wind_direction, power_output]) AS version_count,
       count(DISTINCT data_group) AS group_count,
       count(*) FILTER (quarantine_reason IS NULL) AS valid_copy_count,
       valid_copy_count > 0 AND bool_or(is_kept AND quarantine_reason IS NOT NULL)
           AS valid_copy_lost
FROM judged_readings
WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY turbine_id, timestamp
HAVING count(*) > 1
