-- uses: panel
SELECT year, month, avg(customers) AS avg_customers FROM panel GROUP BY year, month
