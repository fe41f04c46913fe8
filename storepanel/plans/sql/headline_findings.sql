-- uses: panel, negative_impact_stores
WITH per_store AS (
    SELECT count(sales) AS records, min(date) AS first_date, max(date) AS last_date,
        avg(customers::DOUBLE) FILTER (open = 1) AS customers
    FROM panel GROUP BY store
)
SELECT count(*) AS store_count, min(records) AS min_records, max(records) AS max_records,
    min(first_date) AS first_date, max(last_date) AS last_date,
    (SELECT round_even(avg(sales::DOUBLE) * 100, 0) / 100 FROM panel WHERE open = 1)
        AS mean_open_sales,
    round_even(min(customers) * 100, 0) / 100 AS min_mean_customers,
    round_even(max(customers) * 100, 0) / 100 AS max_mean_customers,
    (SELECT store_type FROM panel WHERE open = 1 AND store_type IS NOT NULL AND sales IS NOT NULL
        GROUP BY store_type ORDER BY avg(sales) DESC, store_type LIMIT 1) AS top_store_type,
    (SELECT year || '-' || month FROM panel WHERE promo = 1
        GROUP BY year, month ORDER BY count(*) DESC, year, month LIMIT 1) AS peak_promo_month,
    (SELECT count(*) FROM negative_impact_stores) AS stores_hurt
FROM per_store
