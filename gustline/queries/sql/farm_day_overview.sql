-- What the silver and gold tables say about each farm and date.
SELECT q.*,
       (SELECT count(*) FROM silver_imputed_readings i
        WHERE i.data_group = q.data_group AND i.date = q.date AND is_imputed) AS imputed_count,
       coalesce(turbine_count, 0) AS turbine_count,
       coalesce(anomaly_count, 0) AS anomaly_count,
       avg_power
FROM gold_quality_summary q LEFT JOIN (
    SELECT data_group, date, count(*) AS turbine_count, sum(anomaly_count)::BIGINT AS anomaly_count,
           avg(avg_power) AS avg_power
    FROM gold_daily_summary
    GROUP BY ALL
) USING (data_group, date)
