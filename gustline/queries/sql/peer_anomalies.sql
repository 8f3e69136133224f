SELECT data_group, turbine_id, hour_start,
       avg_power / rated_power AS load_factor,
       median(load_factor) OVER farm_hour AS median_load_factor,
       count(*) OVER farm_hour AS turbine_count
FROM hourly_means JOIN rated_turbines USING (turbine_id)
WINDOW farm_hour AS (PARTITION BY data_group, hour_start)
QUALIFY turbine_count >= 3 AND abs(load_factor - median_load_factor) > 0.3 + 1e-9
