SELECT data_group,
       floor((wind_direction + 15) / 30)::INT % 12 AS sector,
       floor(wind_speed / 5)::INT * 5 AS speed_from,
       count(*) AS reading_count,
       count(*) / sum(count(*)) OVER (PARTITION BY data_group) AS share,
       avg(power_output) AS avg_power
FROM silver_valid_readings
GROUP BY 1, 2, 3
