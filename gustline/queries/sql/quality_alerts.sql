WITH days AS (
    SELECT data_group, date,
           valid_record_count AS v, quarantine_record_count AS q, missing_interval_count AS m
    FROM gold_quality_summary
    WHERE date IS NOT NULL
)
SELECT data_group, date, 'high_quarantine' AS alert, q / nullif(v + q, 0) AS metric
FROM days WHERE metric > 0.05
UNION ALL
SELECT data_group, date, 'high_missing', m / nullif(v + m, 0) AS metric
FROM days WHERE metric > 0.1
UNION ALL
SELECT earlier.data_group, earlier.date + 1, 'volume_drop',
       coalesce(later.v, 0) / nullif(earlier.v, 0) AS metric
FROM days earlier
LEFT JOIN days later ON later.data_group = earlier.data_group AND later.date = earlier.date + 1
WHERE metric < 0.5 AND earlier.date + 1 IN (SELECT date FROM days)
