SELECT appended_at::DATE AS append_date, turbine_id,
       (sum(count(*)) OVER (PARTITION BY append_date))::BIGINT AS total_count,
       count(*) AS row_estimate
FROM raw_readings
WHERE turbine_id <> ''
GROUP BY 1, 2
QUALIFY 50 * row_estimate >= total_count
