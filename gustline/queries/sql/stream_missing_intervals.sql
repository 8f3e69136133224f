SELECT data_group, turbine_id, date,
       unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 10 MINUTE))
           AS missing_timestamp
FROM valid_samples
GROUP BY data_group, turbine_id, date
EXCEPT
SELECT data_group, turbine_id, date, timestamp
FROM valid_samples
