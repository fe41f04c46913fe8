SELECT *, coalesce(200 * abs(estimate - actual) / nullif(abs(estimate) + abs(actual), 0), 0)
    AS term
FROM sales_estimates
JOIN (SELECT store, date, avg(sales::DOUBLE) AS actual FROM store_days GROUP BY store, date)
    USING (store, date)
WHERE actual IS NOT NULL AND isfinite(estimate) AND issuer IS NOT NULL
