-- uses: panel
WITH flagged AS (
    SELECT store, sales,
        coalesce(
            promo2_since_year IS NOT NULL AND promo2_since_week IS NOT NULL
            AND (isoyear(date), week(date)) >= (promo2_since_year, promo2_since_week)
            AND list_contains(
                [lower(left(trim(item, ' '), 3)) FOR item IN string_split(promo_interval, ',')],
                lower(strftime(date, '%b'))),
            false)::INT AS flag
    FROM panel WHERE open = 1 AND sales IS NOT NULL AND promo2 = 1
)
SELECT store,
    count(*) FILTER (flag = 1) AS records_on, count(*) FILTER (flag = 0) AS records_off,
    avg(sales) FILTER (flag = 1) AS mean_sales_on, avg(sales) FILTER (flag = 0) AS mean_sales_off,
    (mean_sales_on / nullif(mean_sales_off, 0) - 1) * 100 AS uplift_pct
FROM flagged GROUP BY store
