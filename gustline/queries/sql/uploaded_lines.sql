-- The non-blank lines of every upload, numbered from 1 and split into fields.
WITH files AS (
    SELECT file_name,
           list_filter(
               regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$'),
               lambda line: trim(line, ' ') <> ''
           ) AS lines
    FROM landing_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
)
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
           lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
       ) AS fields
FROM lines
