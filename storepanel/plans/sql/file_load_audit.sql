-- uses: sales_lines
SELECT file_id, file_name, count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'missing_key') AS missing_key,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    min(date) FILTER (outcome = 'accepted') AS first_date,
    max(date) FILTER (outcome = 'accepted') AS last_date
FROM (SELECT file_id, file_name FROM sales_files) LEFT JOIN sales_lines USING (file_id)
GROUP BY file_id, file_name
