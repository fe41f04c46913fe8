-- uses: panel
SELECT record_id, store,
    row_number() OVER (PARTITION BY store ORDER BY date, record_id) AS day_number,
    date, sales, customers, open
FROM panel
