-- uses: panel
SELECT store, date, count(*) AS records, avg(sales) AS mean_sales, avg(customers) AS mean_customers
FROM panel GROUP BY store, date
