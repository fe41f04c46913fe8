-- uses: panel
SELECT store, factor,
    count(*) FILTER (flag = 1) AS records_on, count(*) FILTER (flag = 0) AS records_off,
    avg(sales) FILTER (flag = 1) AS mean_sales_on, avg(sales) FILTER (flag = 0) AS mean_sales_off,
    (mean_sales_on / nullif(mean_sales_off, 0) - 1) * 100 AS uplift_pct
FROM (
    SELECT store, sales, open, 'promo' AS factor, promo AS flag FROM panel
    UNION ALL
    SELECT store, sales, open, 'school_holiday', school_holiday FROM panel
)
WHERE open = 1 AND sales IS NOT NULL GROUP BY store, factor
