SELECT data_group, date_trunc('hour', timestamp) AS hour_start,
       count(*) FILTER (NOT is_late) AS sample_count,
       count(*) FILTER (is_late) AS late_count,
       count(DISTINCT turbine_id) FILTER (NOT is_late) AS turbine_count,
       avg(power_output) FILTER (NOT is_late) AS avg_power,
       max(power_output) FILTER (NOT is_late) AS max_power
FROM (SELECT *, received_at > timestamp + INTERVAL 2 HOUR AS is_late FROM valid_samples)
GROUP BY ALL
