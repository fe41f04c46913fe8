-- uses: last_n_per_store
SELECT store, count(*)::INT AS records, min(date) AS first_date, max(date) AS last_date,
    round_even(avg(sales::DOUBLE) * 1000, 0) / 1000 AS avg_sales,
    round_even(avg(customers::DOUBLE) * 1000, 0) / 1000 AS avg_customers
FROM last_n_per_store GROUP BY store
