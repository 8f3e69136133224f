WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY data_group, turbine_id, measure ORDER BY timestamp)
           - row_number() OVER (
               PARTITION BY data_group, turbine_id, measure, stuck_value ORDER BY timestamp
           ) AS run
    FROM silver_valid_readings
    UNPIVOT (stuck_value FOR measure IN (wind_speed, wind_direction, power_output))
)
SELECT data_group, turbine_id, measure, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       stuck_value, count(*) AS reading_count
FROM numbered
WHERE stuck_value <> 0
GROUP BY data_group, turbine_id, measure, stuck_value, run
HAVING count(*) >= 6
