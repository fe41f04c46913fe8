-- uses: panel
SELECT *, (SELECT count(*) FROM panel) AS row_count, 21 AS column_count
FROM panel ORDER BY record_id LIMIT 5
