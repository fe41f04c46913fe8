SELECT store, year(date)::INT AS year, month(date)::INT AS month,
    avg(sales::DOUBLE) AS mean_sales, avg(customers::DOUBLE) AS mean_customers
FROM store_days GROUP BY ALL
