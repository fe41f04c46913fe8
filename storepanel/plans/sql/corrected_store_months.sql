-- uses: corrected_records
SELECT store, year(date)::INT AS year, month(date)::INT AS month, count(*) AS records,
    avg(sales) AS mean_sales, avg(customers) AS mean_customers, max(date) AS last_date
FROM corrected_records SEMI JOIN stores USING (store) GROUP BY ALL
