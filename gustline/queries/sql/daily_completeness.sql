SELECT turbine_id, date, data_group,
       sum(is_covered::INT)::INT AS covered_hours, sum(is_covered::INT) / 24 AS completeness
FROM service_hours
GROUP BY ALL
