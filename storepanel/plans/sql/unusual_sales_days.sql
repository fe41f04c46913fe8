WITH centred AS (
    SELECT *, median(sales::DOUBLE) OVER (
        PARTITION BY store, isodow(date), promo IS NOT DISTINCT FROM 1) AS usual_sales
    FROM store_days SEMI JOIN stores USING (store)
    WHERE open = 1 AND sales IS NOT NULL
)
SELECT record_id, store, date, sales, usual_sales,
       median(abs(sales - usual_sales)) OVER (
           PARTITION BY store, isodow(date), promo IS NOT DISTINCT FROM 1) AS spread,
       (sales - usual_sales) / nullif(spread, 0) AS score
FROM centred
QUALIFY abs(score) > 5
