WITH times AS (
    SELECT DISTINCT data_group, turbine_id, timestamp, true AS seen
    FROM sensor_samples
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
), days AS (
    SELECT data_group, turbine_id, timestamp::DATE AS date,
           min(timestamp) AS min_ts, max(timestamp) AS max_ts
    FROM times
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(min_ts, max_ts, INTERVAL 10 MINUTE)) AS timestamp FROM days
)
SELECT data_group, turbine_id, date, min_ts, max_ts,
       timestamp AS expected_timestamp, seen IS NOT NULL AS is_observed
FROM grid LEFT JOIN times USING (data_group, turbine_id, timestamp)
