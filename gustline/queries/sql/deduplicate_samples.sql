SELECT *
FROM sensor_samples
QUALIFY turbine_id IS NULL OR timestamp IS NULL
     OR row_number() OVER (PARTITION BY turbine_id, timestamp ORDER BY received_at, sample_id) = 1
