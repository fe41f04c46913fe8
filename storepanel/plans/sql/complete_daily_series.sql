WITH points AS (
    SELECT store, date, isodow(date) AS weekday, avg(sales) AS sales
    FROM store_days SEMI JOIN stores USING (store) GROUP BY store, date
), observed AS (
    SELECT * FROM points WHERE sales IS NOT NULL
), calendar AS (
    SELECT store, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM points GROUP BY store
)
SELECT c.store, c.date,
       coalesce(a.sales + (b.sales - a.sales) * ((c.date - a.date) / nullif(b.date - a.date, 0)),
                a.sales, b.sales) AS sales,
       CASE WHEN a.date = c.date THEN 'observed'
            WHEN a.date < b.date THEN 'interpolated'
            WHEN coalesce(a.date, b.date) IS NOT NULL THEN 'carried'
            ELSE 'missing' END AS source
FROM calendar c
ASOF LEFT JOIN observed a ON a.store = c.store AND a.weekday = isodow(c.date) AND c.date >= a.date
ASOF LEFT JOIN observed b ON b.store = c.store AND b.weekday = isodow(c.date) AND c.date <= b.date
