SELECT data_group, date,
       count(*) FILTER (kind = 'valid') AS valid_record_count,
       count(*) FILTER (kind = 'quarantine') AS quarantine_record_count,
       count(*) FILTER (kind = 'missing') AS missing_interval_count
FROM (
    SELECT data_group, date, 'valid' AS kind FROM valid_samples
    UNION ALL
    SELECT data_group, date, 'quarantine' FROM judged_samples WHERE NOT is_valid
    UNION ALL
    SELECT data_group, date, 'missing' FROM stream_missing_intervals
)
GROUP BY ALL
