-- uses: panel
SELECT store,
    row_number() OVER (PARTITION BY store ORDER BY date DESC, record_id DESC)::INT AS recency,
    record_id, date, sales, customers, open, promo
FROM panel WHERE date <= DATE '2013-12-31' QUALIFY recency <= 12
