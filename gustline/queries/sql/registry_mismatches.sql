SELECT v.data_group, v.turbine_id,
       CASE WHEN r.turbine_id IS NULL THEN 'unregistered'
            WHEN r.data_group <> v.data_group THEN 'wrong_group'
            WHEN date < commissioned_on THEN 'before_commissioning'
            WHEN date > retired_on THEN 'after_retirement'
       END AS problem,
       count(*) AS reading_count, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM silver_valid_readings v LEFT JOIN turbine_registry r ON v.turbine_id = r.turbine_id
WHERE problem IS NOT NULL
GROUP BY ALL
