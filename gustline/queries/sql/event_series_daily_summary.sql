WITH readings AS (
    SELECT event_type, time_bucket(INTERVAL 15 MINUTE, ts) AS quarter,
           first(value ORDER BY ts, value) AS reading
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), grid AS (
    SELECT event_type, quarter::DATE AS date,
           unnest(generate_series(min(quarter), max(quarter), INTERVAL 15 MINUTE)) AS slot
    FROM readings
    GROUP BY 1, 2
), numbered AS (
    SELECT grid.*, reading, count(reading) OVER (PARTITION BY grid.event_type ORDER BY slot) AS n
    FROM grid LEFT JOIN readings ON grid.event_type = readings.event_type AND slot = quarter
), filled AS (
    SELECT *, if(count(*) OVER stretch - 1 <= 3, max(reading) OVER stretch, reading) AS value
    FROM numbered
    WINDOW stretch AS (PARTITION BY event_type, n)
), days AS (
    SELECT event_type, date,
           count(*) AS reading_count,
           count(*) - count(reading) AS missing_interval_count,
           count(value) - count(reading) AS imputed_count,
           avg(value) AS avg_value,
           if(count(value) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std_value
    FROM filled
    GROUP BY ALL
)
SELECT days.*,
       count(*) FILTER (std_value > 0 AND abs(value - avg_value) > 2 * std_value) AS anomaly_count
FROM days JOIN filled USING (event_type, date)
GROUP BY ALL
