WITH pairs AS (
    SELECT r.*, s.power_output AS sample_power, s.wind_speed AS sample_speed,
           abs(r.wind_direction - s.wind_direction) AS turn
    FROM silver_valid_readings r
    LEFT JOIN valid_samples s ON s.turbine_id = r.turbine_id
     AND s.timestamp BETWEEN r.timestamp - INTERVAL 5 MINUTE AND r.timestamp + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY r.turbine_id, r.timestamp
        ORDER BY abs(epoch_us(s.timestamp) - epoch_us(r.timestamp)), s.timestamp
    ) = 1
)
SELECT turbine_id, date, count(*) AS reading_count, count(sample_power) AS pair_count,
       avg(power_output) FILTER (sample_power IS NOT NULL) AS avg_reading_power,
       avg(sample_power) AS avg_sample_power,
       avg(abs(power_output - sample_power)) AS power_difference,
       avg(abs(wind_speed - sample_speed)) AS speed_difference,
       avg(least(turn, 360 - turn)) AS direction_difference
FROM pairs
GROUP BY ALL
HAVING pair_count > 0
