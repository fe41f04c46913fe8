WITH records AS (
    SELECT * FROM store_days SEMI JOIN stores USING (store)
), holidays AS (
    SELECT DISTINCT store, date, state_holiday FROM records WHERE state_holiday IN ('a', 'b', 'c')
), points AS (
    SELECT store, date, avg(sales) AS sales, coalesce(bool_or(promo = 1), false) AS promoted
    FROM records WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
), ordinary AS (
    SELECT * FROM points p
    ANTI JOIN holidays h ON h.store = p.store AND abs(h.date - p.date) <= 3
), normed AS (
    SELECT p.store, p.date, p.sales, avg(o.sales) AS norm
    FROM points p JOIN ordinary o ON o.store = p.store AND o.promoted = p.promoted
        AND isodow(o.date) = isodow(p.date) AND abs(o.date - p.date) <= 28
    GROUP BY ALL
)
SELECT state_holiday, (p.date - h.date)::INTEGER AS day_offset, count(*) AS pairs,
       count(DISTINCT p.store) AS store_count, avg(sales) AS mean_sales, avg(norm) AS mean_norm,
       (mean_sales / nullif(mean_norm, 0) - 1) * 100 AS effect_pct
FROM holidays h JOIN normed p ON p.store = h.store AND abs(p.date - h.date) <= 3
GROUP BY state_holiday, day_offset
