-- uses: panel
WITH kept AS (
    SELECT store, date, sales, avg(sales) OVER (PARTITION BY store) AS store_mean
    FROM panel WHERE open = 1 AND sales IS NOT NULL
)
SELECT store, season, slot::INT AS slot, count(*) AS records, avg(sales) AS mean_sales,
    avg(sales) / nullif(store_mean, 0) AS sales_index
FROM (
    SELECT *, 'weekly' AS season, isodow(date) AS slot FROM kept
    UNION ALL
    SELECT *, 'yearly', month(date) FROM kept
)
GROUP BY store, season, slot, store_mean
