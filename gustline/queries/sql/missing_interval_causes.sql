SELECT m.*,
       CASE WHEN EXISTS (
                FROM silver_quarantine_readings q
                WHERE q.turbine_id = m.turbine_id AND q.timestamp = m.missing_timestamp
            ) THEN 'quarantined'
            WHEN EXISTS (
                FROM silver_valid_readings v
                WHERE v.turbine_id = m.turbine_id AND v.timestamp = m.missing_timestamp
                  AND v.data_group <> m.data_group
            ) THEN 'other_group'
            WHEN EXISTS (
                FROM silver_valid_readings v
                WHERE v.turbine_id = m.turbine_id AND v.data_group = m.data_group
                  AND v.timestamp > m.missing_timestamp - INTERVAL 30 MINUTE
                  AND v.timestamp < m.missing_timestamp + INTERVAL 30 MINUTE
            ) THEN 'off_grid'
            ELSE 'not_received'
       END AS cause
FROM silver_missing_intervals m
