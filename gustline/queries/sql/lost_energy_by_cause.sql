WITH logged AS (
    SELECT turbine_id, started_at, ended_at,
           coalesce(list_position(
               ['gearbox', 'converter', 'pitch', 'icing', 'grid', 'service', 'sensor'],
               lower(trim(fault_type, ' '))
           ), 8) AS cause_no,
           least(ended_at - INTERVAL 1 MICROSECOND, (SELECT max(timestamp) FROM assessed_readings))
               AS last
    FROM fault_log
    WHERE turbine_id IS NOT NULL
), calendar AS (
    SELECT date + to_hours(unnest(range(24))) AS hour
    FROM (SELECT DISTINCT date FROM assessed_readings)
), fault_hours AS (
    SELECT turbine_id, started_at, hour
    FROM logged JOIN calendar ON hour BETWEEN date_trunc('hour', started_at) AND last
    WHERE started_at <= last
), readings AS (
    SELECT turbine_id, timestamp, date_trunc('hour', timestamp) AS hour,
           greatest(expected_power - power_output, 0) AS shortfall
    FROM assessed_readings
), moments AS (
    SELECT turbine_id, timestamp, shortfall, 1 / count(*) OVER (PARTITION BY turbine_id, hour) AS share
    FROM readings
    UNION ALL
    SELECT turbine_id, greatest(hour, min(started_at)), 0, 0
    FROM fault_hours ANTI JOIN readings USING (turbine_id, hour)
    GROUP BY turbine_id, hour
), causes AS (
    SELECT m.*, coalesce(min(cause_no), 9) AS cause_no,
           count(cause_no) > 0 AND count(ended_at) = 0 AS fault_is_open
    FROM moments m LEFT JOIN logged f
      ON f.turbine_id = m.turbine_id AND started_at <= timestamp
     AND timestamp < coalesce(ended_at, 'infinity')
    GROUP BY ALL
)
SELECT turbine_id, date_trunc('month', timestamp)::DATE AS month,
       ['gearbox', 'converter', 'pitch', 'icing', 'grid', 'service', 'sensor', 'other',
        'none_logged'][cause_no] AS cause,
       fault_is_open,
       sum(share) AS hours,
       sum(share * shortfall) AS lost_mwh,
       count(*) FILTER (share = 0) AS unassessed_hours
FROM causes
GROUP BY ALL
