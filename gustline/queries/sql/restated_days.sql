-- The turbine days that differ between an old and a new version of the readings and the summary.
WITH old_readings AS (
    SELECT data_group, turbine_id, date, timestamp, power_output FROM old_silver_valid_readings
), new_readings AS (
    SELECT data_group, turbine_id, date, timestamp, power_output FROM new_silver_valid_readings
), changed AS (
    SELECT DISTINCT data_group, turbine_id, date
    FROM (
        (FROM old_readings EXCEPT FROM new_readings)
        UNION ALL
        (FROM new_readings EXCEPT FROM old_readings)
    )
)
SELECT changed.*,
       CASE WHEN old.date IS NULL THEN 'insert' WHEN new.date IS NULL THEN 'delete' ELSE 'update'
       END AS change_type,
       old.avg_power AS old_avg_power, new.avg_power AS new_avg_power,
       old.reading_count AS old_reading_count, new.reading_count AS new_reading_count,
       old.anomaly_count AS old_anomaly_count, new.anomaly_count AS new_anomaly_count
FROM changed
LEFT JOIN old_gold_daily_summary old USING (data_group, turbine_id, date)
LEFT JOIN new_gold_daily_summary new USING (data_group, turbine_id, date)
