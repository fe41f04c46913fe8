-- uses: last_n_per_store
SELECT store,
    round_even(avg(sales::DOUBLE) * 1000, 0) / 1000 AS avg_sales,
    round_even(avg(customers::DOUBLE) * 1000, 0) / 1000 AS avg_customers,
    store_type
FROM last_n_per_store JOIN stores USING (store) GROUP BY store, store_type
