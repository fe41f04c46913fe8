-- uses: panel
SELECT year, month, count(*) AS records, count(*) FILTER (promo = 1) AS count_promo,
    count(*) FILTER (school_holiday = 1) AS count_school_holiday, avg(customers) AS avg_customers
FROM panel GROUP BY year, month
