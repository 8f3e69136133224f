SELECT source_file, data_group,
       count(*) AS raw_count,
       count(*) FILTER (is_kept AND quarantine_reason IS NULL) AS valid_count,
       count(*) FILTER (is_kept AND quarantine_reason IS NOT NULL) AS quarantine_count,
       count(*) FILTER (NOT is_kept) AS duplicate_count,
       min(timestamp) FILTER (is_kept AND quarantine_reason IS NULL) AS first_valid_ts,
       max(timestamp) FILTER (is_kept AND quarantine_reason IS NULL) AS last_valid_ts
FROM judged_readings
GROUP BY ALL
