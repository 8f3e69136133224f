WITH kept AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM judged_readings WHERE is_kept
), rules AS (
    SELECT rule_name, measure, min_value, max_value FROM quality_rules
    UNION ALL VALUES ('valid_wind_speed_range', 'wind_speed', 0, 60),
                     ('valid_wind_direction_range', 'wind_direction', 0, 360),
                     ('valid_power_output_range', 'power_output', 0, 10)
), failures AS (
    SELECT row_no, data_group, rule_name
    FROM (
        SELECT *, unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
               unnest([wind_speed, wind_direction, power_output]) AS value
        FROM kept
    ) JOIN rules USING (measure)
    WHERE value IS NULL OR isnan(value)
       OR (NOT isnan(min_value) AND value < min_value)
       OR (NOT isnan(max_value) AND value > max_value)
    UNION SELECT row_no, data_group, 'valid_timestamp' FROM kept WHERE timestamp IS NULL
    UNION SELECT row_no, data_group, 'valid_turbine_id' FROM kept WHERE turbine_id IS NULL
), rejected AS (
    SELECT data_group, coalesce(quarantine_reason, min(rule_name)) AS reason
    FROM kept JOIN failures USING (row_no, data_group)
    GROUP BY row_no, data_group, quarantine_reason
), valid AS (
    SELECT data_group, turbine_id, date, timestamp, power_output
    FROM kept ANTI JOIN failures USING (row_no)
), missing AS (
    SELECT data_group, turbine_id, date,
           unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 30 MINUTE)) AS timestamp
    FROM valid
    GROUP BY data_group, turbine_id, date
    EXCEPT SELECT data_group, turbine_id, date, timestamp FROM valid
), filled AS (
    SELECT data_group, turbine_id, date, power_output IS NULL AS is_missing_row,
           if(count(*) OVER stretch - 1 <= 5, max(power_output) OVER stretch, power_output) AS power
    FROM (
        SELECT *, count(power_output) OVER (PARTITION BY data_group, turbine_id ORDER BY timestamp) n
        FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM missing)
    )
    WINDOW stretch AS (PARTITION BY data_group, turbine_id, n)
), anomalous AS (
    SELECT data_group FROM filled
    WINDOW day AS (PARTITION BY data_group, turbine_id, date)
    QUALIFY min(power) OVER day < max(power) OVER day
        AND abs(power - avg(power) OVER day) > 2 * stddev_samp(power) OVER day
)
SELECT *, count(*) AS row_count
FROM (
    SELECT data_group, 'table' AS section, 'bronze_turbine_data' AS name FROM bronze_snapshot
    UNION ALL SELECT data_group, 'table', 'silver_turbine_data' FROM valid
    UNION ALL SELECT data_group, 'table', 'silver_quarantine_turbine_data' FROM rejected
    UNION ALL SELECT data_group, 'table', 'silver_missing_intervals' FROM missing
    UNION ALL SELECT data_group, 'table', 'silver_imputed_turbine_data' FROM filled
    UNION ALL SELECT data_group, 'table', 'gold_turbine_summary'
              FROM valid GROUP BY data_group, turbine_id, date
    UNION ALL SELECT data_group, 'table', 'gold_turbine_anomalies' FROM anomalous
    UNION ALL SELECT data_group, 'table', 'gold_turbine_data_quality_summary'
              FROM kept GROUP BY data_group, date
    UNION ALL SELECT data_group, 'reason', reason FROM rejected
    UNION ALL SELECT data_group, 'rule', rule_name FROM failures
    UNION ALL SELECT data_group, 'fill', if(power IS NULL, 'unfilled', 'imputed')
              FROM filled WHERE is_missing_row
)
GROUP BY ALL
