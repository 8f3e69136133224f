SELECT * EXCLUDE (quarantine_reason, is_kept)
FROM judged_readings
WHERE is_kept AND quarantine_reason IS NULL
