WITH pairs AS (
    SELECT turbine_id,
           lag(timestamp) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end
    FROM silver_valid_readings
)
SELECT *,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
       greatest(gap_end::DATE - gap_start::DATE - 1, 0)::INT AS whole_days_missing
FROM pairs
WHERE gap_end > gap_start + INTERVAL 90 MINUTE
