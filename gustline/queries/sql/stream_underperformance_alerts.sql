WITH assessed AS (
    SELECT *,
           curve_mw[floor(wind_speed)::INT + 1] AS below,
           curve_mw[ceil(wind_speed)::INT + 1] AS above,
           below + (above - below) * (wind_speed - floor(wind_speed)) AS expected_power
    FROM valid_samples JOIN rated_turbines USING (turbine_id)
    WHERE isfinite(below) AND isfinite(above)
)
SELECT turbine_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS sample_count,
       avg(power_output) AS avg_power, avg(expected_power) AS avg_expected_power
FROM assessed
GROUP BY turbine_id, hour_start, rated_power
HAVING sample_count >= 3
   AND avg_expected_power > 0.1 * rated_power + 1e-9
   AND avg_power < avg_expected_power / 2 - 1e-9
