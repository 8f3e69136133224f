WITH measured AS (
    SELECT sample_id,
           unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
           unnest([wind_speed, wind_direction, power_output]) AS value
    FROM sensor_samples
), failures AS (
    SELECT sample_id
    FROM measured JOIN quality_rules USING (measure)
    WHERE value IS NULL OR isnan(value)
       OR (NOT isnan(min_value) AND value < min_value)
       OR (NOT isnan(max_value) AND value > max_value)
)
SELECT * EXCLUDE (received_at)
FROM sensor_samples ANTI JOIN failures USING (sample_id)
