SELECT data_group, date,
       count(*) FILTER (kind = 'valid') AS valid_record_count,
       count(*) FILTER (kind = 'quarantine') AS quarantine_record_count,
       count(*) FILTER (kind = 'missing') AS missing_interval_count
FROM (
    SELECT data_group, date, 'valid' AS kind FROM silver_valid_readings
    UNION ALL
    SELECT data_group, date, 'quarantine' FROM silver_quarantine_readings
    UNION ALL
    SELECT data_group, date, 'missing' FROM silver_missing_intervals
)
GROUP BY ALL
