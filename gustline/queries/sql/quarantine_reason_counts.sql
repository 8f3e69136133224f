SELECT data_group, date, quarantine_reason,
       count(*) AS record_count, count(DISTINCT turbine_id) AS turbine_count
FROM silver_quarantine_readings
GROUP BY ALL
