WITH latest AS (
    SELECT *
    FROM reading_corrections
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
      AND (change_type = 'delete'
           OR change_type = 'upsert' AND data_group IS NOT NULL AND wind_speed BETWEEN 0 AND 60
              AND wind_direction BETWEEN 0 AND 360 AND power_output BETWEEN 0 AND 10
              -- DuckDB skips a range check that a file's statistics, which leave NaN out, satisfy.
              AND NOT isnan(wind_speed + wind_direction + power_output))
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT * EXCLUDE (source_file)
FROM silver_valid_readings ANTI JOIN latest USING (turbine_id, timestamp)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, issued_at), timestamp::DATE AS date
FROM latest
WHERE change_type = 'upsert'
