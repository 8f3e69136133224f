SELECT v.*,
       min(1 + (raw.appended_at >= '2025-11-01')::INT + (raw.appended_at >= '2025-11-08')::INT)
           AS batch_no
FROM silver_valid_readings v JOIN typed_records
USING (turbine_id, timestamp, wind_speed, wind_direction, power_output, source_file)
GROUP BY ALL
