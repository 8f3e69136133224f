WITH weeks AS (
    SELECT data_group, date_trunc('week', date)::DATE AS week_start, turbine_id,
           sum(anomaly_count)::BIGINT AS anomaly_count, sum(reading_count)::BIGINT AS reading_count
    FROM gold_daily_summary
    GROUP BY ALL
)
SELECT *, anomaly_count / reading_count AS anomaly_rate,
       row_number() OVER (
           PARTITION BY data_group, week_start ORDER BY anomaly_rate DESC, turbine_id
       )::INT AS rank_no
FROM weeks
WHERE anomaly_count > 0
QUALIFY rank_no <= 3
