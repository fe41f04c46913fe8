-- uses: panel
SELECT store,
    row_number() OVER (PARTITION BY store ORDER BY date DESC, record_id DESC)::INT AS recency,
    record_id, date, sales, customers
FROM panel WHERE open = 1 QUALIFY recency <= 90
