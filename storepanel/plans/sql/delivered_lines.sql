WITH split AS (
    SELECT kind, file_id,
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM (SELECT 'sales' AS kind, * FROM sales_files UNION ALL SELECT 'stores', * FROM store_files)
), fields AS (
    SELECT kind, file_id, position,
        [trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split)
)
SELECT kind, file_id, body.position, head.fields AS header,
    [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN body.fields] AS fields
FROM fields body JOIN fields head USING (kind, file_id)
WHERE head.position = 1 AND body.position > 1
