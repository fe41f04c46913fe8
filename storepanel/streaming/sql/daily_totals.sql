-- uses: loaded_sales
SELECT date, count(*) AS records, count(*) FILTER (open = 1) AS open_records,
    sum(sales)::BIGINT AS total_sales, sum(customers)::BIGINT AS total_customers
FROM loaded_sales GROUP BY date
