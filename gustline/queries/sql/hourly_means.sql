WITH hours AS (
    SELECT data_group, turbine_id, date_trunc('hour', timestamp) AS hour_start,
           count(*) AS reading_count, avg(wind_speed) AS avg_wind_speed,
           avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north,
           avg(power_output) AS avg_power
    FROM silver_valid_readings
    GROUP BY ALL
)
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east * east + north * north) >= 1e-6
            THEN round((degrees(atan2(east, north)) + 360) % 360, 6) % 360
       END AS avg_wind_direction
FROM hours
