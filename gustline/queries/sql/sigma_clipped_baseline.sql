WITH RECURSIVE passes AS (
    SELECT data_group, turbine_id, date, 0 AS rounds, count(*) AS total, list(power_output) AS kept
    FROM silver_valid_readings
    GROUP BY data_group, turbine_id, date
    UNION ALL
    SELECT data_group, turbine_id, date, rounds + 1, total, remaining
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 2 * std + 1e-9) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
        WHERE len(kept) > 1
    )
    WHERE len(remaining) < len(kept)
)
SELECT data_group, turbine_id, date, rounds,
       len(kept) AS kept_count, total - len(kept) AS removed_count,
       list_avg(kept) AS avg_power, list_stddev_samp(kept) AS std_power
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY data_group, turbine_id, date)
