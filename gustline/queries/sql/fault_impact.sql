WITH seen AS (
    SELECT turbine_id, timestamp, 'valid' AS kind, power_output FROM silver_valid_readings
    UNION ALL SELECT turbine_id, timestamp, 'quarantine', NULL FROM silver_quarantine_readings
    UNION ALL SELECT turbine_id, missing_timestamp, 'missing', NULL FROM silver_missing_intervals
    UNION ALL SELECT turbine_id, timestamp, 'anomaly', NULL FROM gold_power_anomalies
)
SELECT fault_id, f.turbine_id,
       count(*) FILTER (kind = 'valid') AS valid_count,
       count(*) FILTER (kind = 'quarantine') AS quarantine_count,
       count(*) FILTER (kind = 'missing') AS missing_count,
       count(*) FILTER (kind = 'anomaly') AS anomaly_count,
       avg(power_output) AS avg_power
FROM fault_log f LEFT JOIN seen
  ON seen.turbine_id = f.turbine_id
 AND timestamp >= started_at AND timestamp < coalesce(ended_at, 'infinity')
GROUP BY ALL
