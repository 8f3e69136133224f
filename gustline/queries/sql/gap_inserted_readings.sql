SELECT *, false AS is_missing_row FROM silver_valid_readings
UNION ALL BY NAME
SELECT data_group, turbine_id, date, missing_timestamp AS timestamp, true AS is_missing_row
FROM silver_missing_intervals
