-- The data lines of the archived files, numbered, each with its unquoted and trimmed fields.
WITH body AS (
    SELECT * REPLACE (translate(line_text, chr(10) || chr(13), '  ') AS line_text)
    FROM export_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
)
SELECT
    row_number() OVER (ORDER BY file_name, line_id) AS row_id,
    file_name,
    line_id,
    [
        trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ' || chr(9))
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM body
WHERE trim(line_text, ' ' || chr(9)) <> ''
