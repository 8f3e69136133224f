SELECT * EXCLUDE (is_kept)
FROM judged_readings
WHERE is_kept AND quarantine_reason IS NOT NULL
