WITH ids AS (
    SELECT turbine_id FROM silver_valid_readings UNION SELECT turbine_id FROM turbine_registry
), plain AS (
    -- Full-width letters and digits lie 65248 code points above the ordinary ones.
    SELECT turbine_id,
           upper(regexp_replace(array_to_string([
               if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
               FOR c IN string_split(turbine_id, '')
           ], ''), '[\s\pZ]', '', 'g')) AS spelling
    FROM ids
), matches AS (
    SELECT spelling, min(turbine_id) AS registered_id
    FROM plain JOIN turbine_registry USING (turbine_id)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT turbine_id, registered_id, count(*) AS reading_count,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM silver_valid_readings
ANTI JOIN turbine_registry USING (turbine_id)
JOIN plain USING (turbine_id)
JOIN matches USING (spelling)
GROUP BY ALL
