-- uses: panel
SELECT store_type, count(*) AS records,
    CASE WHEN count(DISTINCT customers) > 1 THEN regr_slope(sales, customers) END AS slope,
    CASE WHEN count(DISTINCT customers) > 1 THEN regr_intercept(sales, customers) END AS intercept,
    CASE WHEN count(DISTINCT customers) > 1 AND count(DISTINCT sales) > 1
        THEN pow(corr(sales, customers), 2) END AS r_squared,
    sum(sales) / nullif(sum(customers), 0) AS sales_per_customer
FROM panel
WHERE open = 1 AND sales IS NOT NULL AND customers IS NOT NULL AND store_type IS NOT NULL
GROUP BY store_type
