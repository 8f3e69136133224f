SELECT data_group, (raw.appended_at::DATE - date)::INT AS lag_days,
       count(*) AS row_count,
       count(DISTINCT (turbine_id, date)) FILTER (turbine_id IS NOT NULL) AS turbine_day_count,
       sum(count(*)) OVER (PARTITION BY data_group ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY data_group) AS cumulative_share
FROM typed_records
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
