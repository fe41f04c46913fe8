WITH points AS (
    SELECT store, date, avg(sales) - avg(avg(sales)) OVER (PARTITION BY store) AS deviation
    FROM store_days SEMI JOIN stores USING (store)
    WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
), totals AS (
    SELECT store, if(min(deviation) < max(deviation), sum(deviation * deviation), NULL) AS squares
    FROM points GROUP BY store
)
SELECT store, (b.date - a.date)::INTEGER AS lag_days, count(*) AS pairs,
       sum(a.deviation * b.deviation) / any_value(squares) AS autocorrelation
FROM points a JOIN points b USING (store) JOIN totals USING (store)
WHERE b.date - a.date BETWEEN 1 AND 365
GROUP BY store, lag_days
