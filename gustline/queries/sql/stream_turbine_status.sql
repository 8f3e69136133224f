WITH heard AS (
    SELECT turbine_id, max(received_at) AS last_received_at
    FROM sensor_samples
    WHERE turbine_id IS NOT NULL
    GROUP BY ALL
), newest AS (
    SELECT turbine_id, timestamp AS last_valid_ts, wind_speed, wind_direction, power_output
    FROM valid_samples
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY turbine_id)
)
SELECT *,
       last_valid_ts IS NULL OR last_valid_ts < max(last_valid_ts) OVER () - INTERVAL 3 HOUR
           AS is_silent
FROM heard LEFT JOIN newest USING (turbine_id)
