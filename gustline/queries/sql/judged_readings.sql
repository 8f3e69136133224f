-- Every typed row with its verdict, and whether deduplication keeps it.
SELECT *,
       CASE WHEN timestamp IS NULL THEN 'missing_timestamp'
            WHEN turbine_id IS NULL THEN 'missing_turbine_id'
            WHEN wind_speed IS NULL THEN 'missing_wind_speed'
            WHEN wind_direction IS NULL THEN 'missing_wind_direction'
            WHEN power_output IS NULL THEN 'missing_power_output'
            WHEN wind_speed < 0 THEN 'negative_wind_speed'
            WHEN wind_speed > 60 THEN 'wind_speed_out_of_range'
            WHEN wind_direction < 0 THEN 'negative_wind_direction'
            WHEN wind_direction > 360 THEN 'wind_direction_out_of_range'
            WHEN power_output < 0 THEN 'negative_power_output'
            WHEN power_output > 10 THEN 'power_output_out_of_range'
       END AS quarantine_reason,
       turbine_id IS NULL OR timestamp IS NULL OR row_number() OVER (
           PARTITION BY turbine_id, timestamp
           ORDER BY wind_speed, wind_direction, power_output, data_group, source_file
       ) = 1 AS is_kept
FROM standardize_readings
