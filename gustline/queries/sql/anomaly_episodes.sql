WITH marked AS (
    SELECT *,
           (lag(is_anomaly) OVER series
            AND timestamp <= lag(timestamp) OVER series + INTERVAL 90 MINUTE) IS NOT TRUE AS starts
    FROM anomaly_flags
    WINDOW series AS (PARTITION BY data_group, turbine_id ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY data_group, turbine_id ORDER BY timestamp) AS n
    FROM marked
    WHERE is_anomaly
)
SELECT data_group, turbine_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) AS anomaly_count, max(abs(power_output - avg_power)) AS max_deviation
FROM numbered
GROUP BY data_group, turbine_id, n
