WITH zones AS (
    SELECT turbine_id, time_zone AS zone
    FROM turbine_registry
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
)
SELECT data_group, turbine_id,
       ((timestamp AT TIME ZONE 'UTC') AT TIME ZONE coalesce(zone, 'UTC'))::DATE AS local_date,
       coalesce(zone, 'UTC') AS time_zone,
       min(power_output) AS min_power,
       max(power_output) AS max_power,
       avg(power_output) AS avg_power,
       if(count(power_output) > 1 AND min(power_output) = max(power_output),
          0, stddev_samp(power_output)) AS std_power,
       count(*) AS reading_count
FROM silver_valid_readings LEFT JOIN zones USING (turbine_id)
GROUP BY ALL
