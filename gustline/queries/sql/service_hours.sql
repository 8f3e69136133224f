-- Every hour of every registered turbine's days in service, and whether it has a valid reading.
WITH hours AS (
    SELECT turbine_id, data_group, date,
           unnest(range(date::TIMESTAMP, date + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM turbine_registry JOIN (SELECT DISTINCT date FROM silver_valid_readings)
      ON date >= coalesce(commissioned_on, date) AND date <= coalesce(retired_on, date)
), reported AS (
    SELECT DISTINCT turbine_id, date_trunc('hour', timestamp) AS hour_start, true AS seen
    FROM silver_valid_readings
)
SELECT hours.*, seen IS NOT NULL AS is_covered
FROM hours LEFT JOIN reported USING (turbine_id, hour_start)
