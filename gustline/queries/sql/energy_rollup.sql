SELECT CASE grouping(data_group, turbine_id) WHEN 0 THEN 'turbine' WHEN 1 THEN 'group' ELSE 'fleet'
       END AS level,
       date_trunc('month', hour_start)::DATE AS month, data_group, turbine_id,
       count(*) AS hour_count, sum(avg_power) AS energy_mwh,
       sum(avg_power) FILTER (rated_power IS NOT NULL) / sum(rated_power) AS capacity_factor
FROM hourly_means LEFT JOIN rated_turbines USING (turbine_id)
GROUP BY month, ROLLUP (data_group, turbine_id)
