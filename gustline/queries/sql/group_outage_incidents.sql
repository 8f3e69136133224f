WITH down AS (
    SELECT data_group, hour_start, count(*) FILTER (NOT is_covered) AS silent,
           hour_start - to_hours(row_number() OVER (PARTITION BY data_group ORDER BY hour_start))
               AS incident
    FROM service_hours
    WHERE data_group IS NOT NULL
    GROUP BY data_group, hour_start
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (is_covered) < count(*)
)
SELECT data_group, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS hour_count, max(silent) AS max_silent_count
FROM down
GROUP BY data_group, incident
